"""tidemark: analytics marts, behavioural features and data-quality jobs on Spark.

Every operator is a plain function from DataFrames to a DataFrame, so jobs are
lazy Spark plans that Catalyst optimises end to end.  Jobs that read a folder of
tables and write results live in :mod:`tidemark.plans` and
:mod:`tidemark.streaming`.
"""

__version__ = "0.1.0"
