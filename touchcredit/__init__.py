"""touchcredit: multi-touch marketing attribution on Spark.

The library turns a raw log of ad clicks and conversions, plus daily ad spend,
into revenue credited per marketing channel. Every step is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop and on a large cluster:

* ``touchcredit.sources``    read and write the raw tables (Parquet, CSV lines).
* ``touchcredit.functions``  column expressions shared by every step
  (channel and campaign spelling, conversion flag, money values).
* ``touchcredit.operators``  cleaning, sessions, journeys, attribution models
  (last click, last non-direct, position-based, Markov removal effect),
  comparisons, spend reports.
* ``touchcredit.plans``      stored layers (staged tables, sessions, mart) and
  the daily incremental merge.
* ``touchcredit.streaming``  Structured Streaming versions of ingest,
  sessionization and running aggregates.
* ``touchcredit.jobs``       ready-made jobs that take ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
