"""Training-data operators: scoring, filtering, near-duplicates, search, packing.

Each module holds one operator with its general interface and a job of
``(spark, data_dir)`` that applies it to its whole table. Nothing outside
this package imports it.
"""
