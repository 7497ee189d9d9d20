"""riftstats: a PySpark engine for esports statistics.

It turns landed JSON records and archived web pages of a statistics site into
typed staging tables, keeps them current with keyed merges (batch or
Structured Streaming), loads a normalised warehouse and answers player, team,
champion and tournament questions, all as DataFrame jobs.

Layout:

* ``functions``  - Column expressions: value cleaning, scores, dates, links.
* ``sources``    - table readers, the page archive, CSV and JSON sinks, and
  versioned table publishing.
* ``operators``  - DataFrame -> DataFrame building blocks: record typing,
  keyed merges, the HTML outline stage and page extractors, quality checks,
  graph ratings and models.
* ``plans``      - one job per question, each taking ``(spark, folder)``.
* ``streaming``  - restartable Structured Streaming refreshes.
"""

__version__ = "0.1.0"
