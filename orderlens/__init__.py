"""orderlens: retail order analytics on Spark.

Reads the shop's raw customers, order headers, order lines and returns,
cleans them, and builds customer, revenue, return and data-quality reports
as lazy DataFrame transformations, plus a publishing batch job and
Structured Streaming jobs over the same data.
"""

__version__ = "0.1.0"
