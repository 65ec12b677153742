"""Batch jobs. Each takes paths and settings, writes its output tables and is safe to rerun."""
