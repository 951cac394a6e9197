"""Named jobs: each builds a DataFrame from the delivered tables.

Modules hold the DataFrame-level logic (``DataFrame -> DataFrame``) and, for
each job, a ``run_<name>(spark, source_dir)`` entry that reads the inputs of a
source folder and returns the job's result.
"""
