"""Structured Streaming jobs that update results incrementally as new data arrives.

A job processes all available files, in micro-batches of ``files_per_batch`` files, and returns
its result table. Rerunning it with the same ``output_dir`` resumes from its checkpoint.

Rows may be redelivered or booked arbitrarily late and must still be counted exactly once, so no job sets
a watermark. Jobs on the change feed track IDs and accounts in Spark's state store, on disk. The
billing feed is too large for that: its line IDs are stored in a table partitioned by week, and each batch
reads only the partitions it needs.
"""
