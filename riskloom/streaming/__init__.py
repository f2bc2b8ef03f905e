"""Streaming jobs. Each takes ``(spark, data_dir, settings)`` and returns the table it maintains.

A stream monitors its input directory and merges every micro-batch into a versioned table. The merges are
order-independent, so no watermark is needed and late data is never dropped.
"""
