"""Ready-to-run jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the archive's tables as ``<name>.parquet`` files.  Jobs that
write (archive appends, compaction, ingest, streams) stage their output in a
fresh folder under the session's ``spark.checkpoint.dir``.
"""
