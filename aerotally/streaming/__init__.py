"""Streaming jobs that update tables and metrics as files arrive.

No job uses a watermark, because late rows must never be dropped. Results are independent of batch
boundaries, arrival order and restarts. To resume a job, rerun it with the same ``output``.
"""
