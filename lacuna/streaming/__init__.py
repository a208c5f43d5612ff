"""Structured Streaming jobs that process new files as they arrive in the input tables.

Each job stores its tables and checkpoints under ``output_dir``. When restarted with the same directory,
it resumes from its checkpoint with exactly-once semantics. By default, it processes all available files
in micro-batches of ``batch_bytes`` and returns its table. Given a trigger interval such as
``every="1 minute"``, it runs until its query is stopped.

No job sets a watermark, so duplicates and late data are handled correctly regardless of delay.
"""
