"""Structured Streaming jobs for the intraday desk.

Each job reads a feed as a file stream with its declared schema and writes through
``foreachBatch``.  A batch is made idempotent against its target (an anti-join on the event id,
or replacement of the partitions it touches), so a batch replayed after a failure neither loses
nor repeats rows, and the checkpoint lets a stopped job resume where it left off.  Late events
are never dropped: there is no watermark-based state to evict them.
"""
