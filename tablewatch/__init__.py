"""tablewatch: data-quality monitoring and engagement analytics on Spark DataFrames.

Every public operator is a function from DataFrames to a DataFrame, built from
Spark's built-in expressions so Catalyst can push filters to the scan, prune
columns and plan partial aggregation. Only sinks, jobs and stream runners start
Spark jobs.
"""

__version__ = "0.1.0"
