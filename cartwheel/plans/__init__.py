"""Runnable jobs.  Each takes ``(spark, tables_dir)``, reads the stored tables
below ``tables_dir`` and returns its result as a DataFrame; jobs with sinks
write them below the shared work folder (``spark.checkpoint.dir``)."""
