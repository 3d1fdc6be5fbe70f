"""Batch jobs. Each takes a Spark session and the input table directory and returns a DataFrame.

Jobs that publish tables also take ``warehouse_dir``, which defaults to a new subdirectory of
``spark.checkpoint.dir``. ``sql/`` contains the reference SQL for each job with an exact result.
"""
