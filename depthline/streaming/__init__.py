"""Structured Streaming jobs. Each resumes from its checkpoint and returns the started query.

Most jobs accept arbitrarily late data. That rules out a watermark, and without one Spark's state
store would grow without bound. They therefore keep their state in time-partitioned tables, and
each micro-batch reads only the affected partitions.
"""
