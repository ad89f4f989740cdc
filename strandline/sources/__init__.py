"""Readers and writers for files, record formats, archives, typed Parquet and TSV."""
