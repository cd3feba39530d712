"""Jobs over a data folder: each function takes ``(spark, data_dir)``, reads
the tables it needs from ``<data_dir>/<table>.parquet`` and returns the
result DataFrame."""
