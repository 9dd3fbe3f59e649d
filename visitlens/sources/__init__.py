"""Readers for the raw inputs: access logs, catalogs, ranges and profiles."""
