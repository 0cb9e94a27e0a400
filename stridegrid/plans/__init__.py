"""Jobs over stored tables: each function takes ``(spark, base)``, where ``base`` is a folder
holding the tables as ``{name}.parquet``, and returns a lazy DataFrame."""
