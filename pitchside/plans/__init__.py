"""Jobs users run.  Each public job takes ``(spark, tables_dir)`` and returns a DataFrame."""
