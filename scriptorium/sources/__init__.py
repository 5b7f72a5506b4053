"""Readers for stored tables, files, MARC dumps and the writers of reports."""
