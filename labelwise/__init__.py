"""labelwise: binary classification on large labelled numeric tables, as Spark jobs.

The library covers the whole life of a labelled table: ingesting raw CSV text,
auditing and profiling it, sampling and splitting it repeatably, scaling
features, fitting MLlib classifiers, evaluating scored rows with threshold and
ranking metrics, keeping an append-only results log and exporting report
tables.  Every operator takes the caller's SparkSession or DataFrame and
returns DataFrames (or fitted models); nothing creates or stops a session.

Sub-packages:

* ``functions``  column expressions shared by the operators (hashing, parsing,
  finiteness, feature-column discovery, sorted-array search).
* ``sources``    readers and writers: Parquet tables, shard files, the
  results log, CSV reports.
* ``operators``  DataFrame -> DataFrame building blocks (profiles, sampling,
  scaling, models, metrics, raw-line parsing, log cleaning, upserts).
* ``plans``      end-to-end dataflows composed from the operators (ingest,
  prepare, model comparison, report export).
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       named jobs of ``(spark, data_dir)`` over the standard tables.
"""

__version__ = "0.1.0"
