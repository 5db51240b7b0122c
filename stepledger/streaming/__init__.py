"""Structured Streaming jobs that update tables incrementally as records arrive.

Each job stores its checkpoint and tables under one directory. When restarted with that directory,
it resumes from the checkpoint without losing or duplicating rows. No job uses an event-time
watermark, because trackers can sync weeks late and their records must still be processed.
"""
