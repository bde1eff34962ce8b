"""Job entry points. Each takes a SparkSession and an input directory, and returns its result.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
