"""Readers for input files and tables, and atomic writes for results."""
