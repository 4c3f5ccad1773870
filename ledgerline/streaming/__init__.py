"""Structured Streaming jobs over the sales topic and the quote payloads.

Row-wise jobs (cleaning, flattening) use a file sink whose commit log makes
them exactly-once.  Aggregating jobs keep their state in the query
checkpoint and write each micro-batch's changed rows with ``foreachBatch``
into an upsert log keyed by batch id, so a re-run batch overwrites its own
output instead of adding to it.
"""
