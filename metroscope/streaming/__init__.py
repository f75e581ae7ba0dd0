"""Incremental versions of the metric jobs on Structured Streaming.

Each job reads a raw table as a file stream, keeps a validated,
de-duplicated store of the rows it needs, and after every micro-batch
recomputes only the output partitions the batch touched.  Progress lives in
the query's checkpoint folder, so a stopped job restarts where it left off;
because every merge is idempotent, a batch replayed after a failure neither
loses nor double-counts rows.
"""
