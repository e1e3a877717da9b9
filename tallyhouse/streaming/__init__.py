"""Structured Streaming jobs that incrementally update warehouse tables.

These jobs accept arbitrarily late data, so they use no watermarks. Each micro-batch is reduced,
merged into only the affected partitions, and published in one commit. Tables are partitioned by
period, with each period split into ``buckets`` by key hash. Every merge is idempotent, so replaying
a batch after a failure has no effect, and results are independent of arrival order and batch size.

Each job returns a configured ``DataStreamWriter``: choose a trigger and call ``start()``.
"""
