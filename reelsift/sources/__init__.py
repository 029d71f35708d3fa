"""Readers and writers for input tables, CSV files, text reports and versioned tables."""
