"""Domain builders: DataFrame-to-DataFrame steps of the sales warehouse,
the normalised store and the market-data ingest.

Modules that can state their result in SQL carry it as a top-level constant
written for DuckDB over the raw tables, next to the code it describes.
"""
