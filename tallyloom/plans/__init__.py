"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output take an ``output_dir``, and jobs that reuse earlier results take a
``store_dir`` that persists across runs. If these are omitted, a job uses a new directory under
``spark.checkpoint.dir``.
"""
