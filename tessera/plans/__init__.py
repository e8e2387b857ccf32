"""Jobs: the operators composed into the permit, price and fraud workloads.

Each job has a DataFrame-level function (input frames in, result frame out)
and a ``run_*`` entry point taking ``(spark, folder)`` that reads the raw
tables from ``folder``, writes the job's tables and returns its result.
"""
