"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the running
query. The directory holds both the results and the checkpoint, so a job restarted on the same directory
resumes with exactly-once semantics. The matching ``read_*`` function returns the
current results.
"""
