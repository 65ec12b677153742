"""Taxi-fare modelling on Spark: ingest, explore, train, evaluate, release and score."""

__version__ = "0.1.0"
