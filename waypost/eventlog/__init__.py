"""Data quality checks and simple per-event views of the event log."""
