"""lakeshore: lake ELT and analytics jobs on Spark DataFrames.

Raw review, business and landing-feed data is read with declared schemas,
refined into a star schema and a wide gold table, published to files,
catalog tables and JDBC databases, and queried for rankings, ratings, sales
and word frequencies. Every job is a plain function over DataFrames, so
Catalyst plans it and Spark distributes it.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
