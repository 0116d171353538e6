"""End-to-end jobs. Each public ``*_job`` function takes ``(spark, data_dir)``,
reads the named tables of ``data_dir`` and returns the job's result DataFrame;
jobs that store output write under the session's shared folder
(``spark.checkpoint.dir``)."""
