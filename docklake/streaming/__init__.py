"""Structured Streaming jobs: live polling, continuous loading, and incremental updates of derived tables.

Snapshots can arrive weeks late and must not be dropped. A watermark would drop them, and without one Spark's state
store would grow unbounded. These jobs therefore keep their state in date-partitioned tables, and each micro-batch
reads and rewrites only the affected partitions. The exception is `liveness`, which needs only the current state.
"""
