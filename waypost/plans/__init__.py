"""Batch jobs that read and write the data lake. Each is idempotent and can be restarted after an interruption."""
