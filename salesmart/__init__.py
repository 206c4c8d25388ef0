"""salesmart: e-commerce sales analytics on Spark.

Raw marketplace extracts (orders, lines, payments, reviews, customers,
sellers, products, category names, locations) are loaded into typed
tables, audited, modelled as a star schema and summarised into the
measures of a sales dashboard.  Every step is a DataFrame transformation,
so the same code runs on a laptop and on a cluster.

Sub-packages:

- ``sources``: table specs, Parquet table access, CSV extract loading,
  warehouse writes and database export.
- ``functions``: column expressions (text matching, lenient parsing,
  time spans, dashboard measures).
- ``operators``: reusable table operators (audits, top-k, ranking,
  lookups).
- ``plans``: the queries, each a function ``(spark, folder) -> DataFrame``.
- ``streaming``: Structured Streaming jobs over arriving extracts.
"""

__version__ = "0.1.0"
