"""Published jobs. Each public function takes ``(spark, data_dir)``, reads the
input tables stored as ``<data_dir>/<table>.parquet`` and returns a DataFrame."""
