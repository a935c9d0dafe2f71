"""Readers and writers for raw tables, CSV files, published outputs and versioned tables."""
