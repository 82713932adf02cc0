"""Jobs: each function takes (spark, base_dir) and returns the job's result DataFrame.

``base_dir`` is the folder holding the event logs as ``<name>.parquet``.
The jobs are thin compositions of ``rivulet.operators``; their docstrings say
what each computes.
"""
