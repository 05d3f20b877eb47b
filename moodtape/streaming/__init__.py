"""Structured Streaming jobs that incrementally update stored tables as files arrive.

By default a job processes all available data and stops; with ``TriggerConfig(every=...)`` it keeps
running. When restarted with the same ``store_dir``, it resumes from its checkpoint.

State is kept in stored tables rather than in watermarked state. Which rows a watermark drops
depends on arrival order, whereas these results depend only on the input rows, regardless of
ordering, batch boundaries or restarts.
"""
