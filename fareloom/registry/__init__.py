"""Table-based registry of experiments, runs, model versions and aliases, processed in bulk across all models."""
