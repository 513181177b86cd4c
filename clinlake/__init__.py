"""Clinical-records analytics on Spark.

Batch jobs turn normalised clinical tables into nested encounter documents and
flat reporting views; change-stream jobs decode captured change records, match
registrations in event time and keep mirrors and archives current.  Every job
is a function from DataFrames to a DataFrame built from Spark's own operators.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
