"""salesmart: a retail sales warehouse built on Spark.

Loads order-line deliveries (landed tables, CSV exports, workbooks) into a star schema of
one fact and five dimensions with exact decimal measures and reproducible surrogate keys,
audits the load against its source, and answers revenue, margin, trend, product, customer,
geography, shipping and discount questions as lazy DataFrames.
"""

__version__ = "0.1.0"
