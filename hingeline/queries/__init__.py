"""Predefined queries over a data set, each a function of `(spark, data_dir)`.

Each query runs one job or operator with fixed settings. Any output is written to a new folder
under `spark.checkpoint.dir`; call the job directly to choose the folder or other settings.
"""
