"""Continuous loads built on Structured Streaming.

Rows can arrive more than a year late and must still be counted exactly once, so a watermark could
never evict state. The jobs therefore keep no streaming state. They track processed rows in their
output tables, and apply each micro-batch with the same operators as a batch load.
The tables are partitioned so that a micro-batch reads only the partitions it affects.
"""
