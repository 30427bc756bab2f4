"""Jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Daily jobs overwrite the date partitions they cover and can be rerun into the
same directory. Training jobs never overwrite, so each run needs its own directory.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB queries. The tests compare
the two, and analysts can use the SQL as the reference definition of each metric.
"""
