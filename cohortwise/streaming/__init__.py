"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because data can arrive weeks late and must still be processed. Each job
checkpoints inside its output directory and all writes are idempotent, so a job can be restarted on
the same directory after a stop or failure at any point.
"""
