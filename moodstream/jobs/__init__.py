"""End-to-end batch jobs that produce a report or a persisted result."""
