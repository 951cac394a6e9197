"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface on DataFrames, plus a
``run_<name>(spark, source_dir)`` function that applies it to the delivered
tables.
"""
