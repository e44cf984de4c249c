"""clicktrail: clickstream analytics for e-commerce user-action logs on Spark.

The package turns raw `_`-separated action logs into typed DataFrames and
answers the shop's standing questions about them: which product categories
lead by clicks, orders and payments; which sessions click each leading
category most; and how often a visitor on one page moves straight on to the
next page of a funnel.  Every operator is a plain function from DataFrames to
DataFrames built from Spark's own expressions, so Catalyst plans the work and
the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
