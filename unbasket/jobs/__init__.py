"""Batch jobs. Each takes a SparkSession and a delivery folder, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
