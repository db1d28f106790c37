"""Batch reports and loads, one package per subject area.

Each package's modules take DataFrames and parameters. `queries` runs them against a warehouse
directory with standard parameters, and `expected` defines their expected results in SQL for tests.
"""
