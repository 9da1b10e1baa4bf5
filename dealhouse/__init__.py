"""Incremental loading, modelling, validation and analysis of CRM data on Spark."""

__version__ = "0.1.0"
