"""DataFrame building blocks: record typing, keyed merges, the HTML outline stage and extractors,
ranks, neighbours, ratings, models and reference checks."""
