"""Streaming jobs that incrementally update stored tables from incoming files.

Rows can arrive months late and must still be processed, so no job sets a watermark. Monthly totals
are kept in Spark's state store. All larger state is kept in partitioned tables, and each batch
reads only the partitions it affects.
"""
