"""Jobs: each ``*_job(spark, tables_dir)`` reads the stored tables and returns
one result DataFrame; the function it wraps takes DataFrames only."""
