"""Batch jobs over the shop tables, grouped by subject."""
