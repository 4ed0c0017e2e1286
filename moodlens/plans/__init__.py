"""Named jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` holds the landed raw tables (``<name>.parquet``).  Jobs that
store a stage write it under :func:`moodlens.sources.stage_dir`, inside the
shared folder named by ``spark.checkpoint.dir``.
"""
