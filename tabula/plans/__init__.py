"""Named jobs. Each job is a function ``(spark, data_dir) -> DataFrame`` over the Parquet tables
in ``data_dir``; jobs with side outputs also have a ``*_job`` form returning a ``JobResult``."""
