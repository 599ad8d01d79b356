"""Job entry points that take a SparkSession and a source directory and return a DataFrame.

These are the quickest way to run a job on a set of exports without setting up a mart; see
:mod:`beatbook.queries.workspace` for where their tables are stored.
"""
