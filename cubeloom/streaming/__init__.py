"""Structured Streaming jobs over incoming extracts and the cell update log.

Each job stores its tables and checkpoint in a ``target`` directory. When restarted with the same
directory, it resumes from the checkpoint and processes only new files.

An update may be saved days after it was entered and must not be dropped, so no job uses an
event-time watermark. State is stored in RocksDB.
"""
