"""Incremental versions of the batch jobs over arriving files and rows."""
