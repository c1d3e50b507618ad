"""Structured Streaming jobs that incrementally update output tables as files arrive.

They apply the same transformations as the batch jobs. None of them sets a watermark, because late
data must never be dropped. State is stored in RocksDB to keep it off the executor heap.
"""
