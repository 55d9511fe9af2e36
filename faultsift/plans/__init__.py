"""Named batch queries and jobs.

Each takes a SparkSession and the location of the input tables and returns a DataFrame. Jobs that
write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
