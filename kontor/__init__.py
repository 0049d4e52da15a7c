"""kontor: sales analytics for a clothing wholesaler on Apache Spark.

Raw order-system extracts (orders, order lines, customers, products,
shipments and three small lookup tables) are cleaned into a processed
layer, joined into sales marts and summarised into business results:
margins, top partners, sales by dimension, average order value, and
year-over-year and year-to-date growth.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans it and the work runs on the
cluster.  I/O happens only at the edges (``kontor.sources``,
``kontor.plans.layers`` and ``kontor.streaming``).
"""

__version__ = "0.1.0"
