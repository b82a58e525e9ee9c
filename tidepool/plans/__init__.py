"""Whole jobs.  Each public job takes ``(spark, data_dir)`` plus keyword
options and returns its result as a DataFrame.  Jobs that have an exact
relational definition carry it as a ``*_SQL`` constant (DuckDB dialect, over
the input tables registered as views under their own names) so tests can
compare the Spark plan with an independent engine."""
