"""Spark jobs for library catalogue and digital-collection data.

The package assembles, cleans and audits MARC records, derives deduplicated
authority files, links names and places to reference tables, extracts
metadata from stored pages, builds citations and media manifests, verifies
file fixity and analyses wiki revision histories.  Every job is a DataFrame
plan; HTTP lookups of the original workflow are joins against stored
snapshot tables.
"""

__all__ = ["session", "schemas"]
