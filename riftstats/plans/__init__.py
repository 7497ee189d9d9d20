"""Jobs, one per question, each a function of (spark, folder) returning a DataFrame."""
