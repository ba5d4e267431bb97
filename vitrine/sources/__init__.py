"""Typed readers for the shop tables and the request log."""
