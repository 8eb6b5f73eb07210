"""Ready-made jobs over a dataset folder.

Each job takes ``(spark, root)``, where ``root`` holds the raw tables
(``event_lines``, ``profile_records``, ...) as Parquet, reads what it needs,
and returns the result DataFrame. Keyword arguments override the defaults.
"""
