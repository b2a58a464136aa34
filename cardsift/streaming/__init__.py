"""Structured Streaming jobs whose results are independent of arrival order and batch boundaries.

No job sets a watermark, because rows can arrive days late and would be dropped. State is therefore
retained for the lifetime of the job, so the RocksDB state store is used on clusters.
"""
