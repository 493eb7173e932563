"""Readers and writers for source tables, daily files, the raw zone and stored tables."""
