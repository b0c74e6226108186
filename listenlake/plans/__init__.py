"""Jobs: each has a DataFrame-level function and a ``*_job(spark, tables_dir)`` runner."""
