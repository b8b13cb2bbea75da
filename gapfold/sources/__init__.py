"""Readers and writers for input tables, raw CSV files, versioned outputs and exports."""
