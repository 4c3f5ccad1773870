"""ledgerline: a Spark-native retail sales warehouse.

Raw order lines arrive as a headered export or as JSON messages on a topic.
The library decodes and cleans them with fixed rules (batch or Structured
Streaming), stages them, builds a star schema and a sales summary mart,
derives a normalised store, checks keys, and flattens market-data payloads.
Every step is a DataFrame transformation; reading and writing stay at the
edges so the same code serves files, catalog tables and streams.
"""

__version__ = "0.1.0"
