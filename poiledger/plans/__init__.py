"""Batch jobs that publish tables: the extract, its variants, and maintenance of its output."""
