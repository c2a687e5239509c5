"""Named jobs of ``(spark, data_dir)`` over the standard tables of a study folder.

``data_dir`` holds one ``<table>.parquet`` dataset per table: ``collisions``,
``raw_lines``, ``scored_events``, ``results_log``, ``model_presets`` and
``feature_catalog``.  Jobs that write (logs, reports, prepared splits,
merged tables) write below the session's ``spark.checkpoint.dir``.
"""
