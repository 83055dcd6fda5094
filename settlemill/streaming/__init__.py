"""Structured Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame and returns the running query, which checkpoints to the
warehouse. ``every`` sets the trigger interval; without it, the query processes all available data and stops.

Each has a companion job that takes ``(spark, data_dir)`` and replays a stored table through the query in batches,
stopping it after each batch and restarting it from its checkpoint.
"""
