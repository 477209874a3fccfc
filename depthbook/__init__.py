"""Order-book archive replay, live depth-feed sequencing and backfill planning on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL
expressions, windows, aggregations and joins, so Catalyst plans it and the work
spreads over the cluster by archive, price level, sample block or connection.
"""

__version__ = "0.1.0"
