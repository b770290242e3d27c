"""Built-in jobs that run on a directory of input tables.

Every public function in the subpackages takes `(spark, data_dir)` and returns a DataFrame. Jobs
that write output use a new directory under `spark.checkpoint.dir` unless given an output path.
"""
