"""The jobs users run.

Each job is ``job(spark, data_dir, **params) -> DataFrame`` over the tables
``<data_dir>/<name>.parquet``; jobs that write take an ``out_dir``.
"""
