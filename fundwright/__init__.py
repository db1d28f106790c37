"""Warehouse history, fund reporting and event monitoring for an investment administrator."""

__version__ = "0.1.0"
