"""Readers and writers for project tables, CSV exports, reports and incrementally updated tables."""
