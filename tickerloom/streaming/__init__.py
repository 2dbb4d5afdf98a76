"""Streaming jobs that incrementally update tables as files land.

State is stored in warehouse tables rather than executor memory. There is no watermark, because corrections must be
applied however late they arrive. Each micro-batch commits atomically, and the highest ``ingest_seq`` wins. Results are
therefore independent of batch boundaries and arrival order, and replaying a batch is idempotent.
"""
