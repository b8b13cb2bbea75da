"""Spark jobs for preparing, modelling and evaluating tables with missing values."""

__version__ = "0.1.0"
