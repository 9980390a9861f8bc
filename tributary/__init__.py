"""tributary: ingestion, change-data-capture and lake-table jobs on Spark.

The package turns landed JSON-lines files, event topics and change-data-capture
feeds into analytical tables, and answers questions over them:

* ``sources``    -- table, topic and JDBC readers, bounded and streaming.
* ``functions``  -- column-level helpers: strict JSON typing, time parsing,
  barcodes, stable row ids.
* ``operators``  -- DataFrame-to-DataFrame building blocks: keyed merges,
  change decoding and replay, versioned tables, ordered-within-key helpers.
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs with checkpoints and
  exactly-once sinks.
"""

__version__ = "0.1.0"
