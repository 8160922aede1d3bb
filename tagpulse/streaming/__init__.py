"""Structured Streaming jobs over the post log.

Every job reads a file stream, keeps a checkpoint under its output folder and
writes through an exactly-once sink (the file sink's commit log, or
``foreachBatch`` into the versioned store), so a stop and restart neither
loses nor repeats input. ``run_to_end`` drives a query with
``Trigger.AvailableNow`` and waits for it.
"""
