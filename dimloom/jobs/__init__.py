"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write snapshots, logs or stream progress do so in a fresh folder
under ``spark.checkpoint.dir``.
"""
