"""Prepare a text corpus for training language models: filter, deduplicate, count, pack, shard and archive.

Each operator takes DataFrames and reads only its documented columns, so extra columns never
cause name collisions. ``queries`` applies each operator to the stored tables.
"""
