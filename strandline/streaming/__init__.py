"""Streaming jobs that incrementally update stored tables as files and log rows arrive.

Each job takes a streaming DataFrame and a checkpoint directory, and returns a configured
``DataStreamWriter``: the caller may set a trigger and then calls ``start()``. When restarted from
the same checkpoint, a job resumes without data loss or duplicates. There are no watermarks,
because late data must always be processed.
"""
