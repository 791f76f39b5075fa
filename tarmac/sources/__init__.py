"""Readers and writers for CSV deliveries, datasets, table stores and scratch space."""
