"""Job entry points that read files and write tables.

A job's ``source`` is a glob pattern, a list of patterns, or a DataFrame of files. Jobs never
overwrite or delete existing output.
"""
