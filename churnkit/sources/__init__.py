"""Readers and writers: service tables, uploaded CSV files, landing and exports."""
