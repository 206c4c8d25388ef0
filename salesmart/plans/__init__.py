"""The queries.  Each public query is a function ``(spark, folder) -> DataFrame``
over a folder holding one ``<table>.parquet`` per marketplace table; the
``*_from`` functions beside them take DataFrames and compose freely."""
