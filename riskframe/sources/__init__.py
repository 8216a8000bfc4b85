"""Readers and writers: datasets, CSV files and folders, monthly snapshots and keyed tables."""
