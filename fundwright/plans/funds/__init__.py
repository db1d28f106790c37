"""Loading, validation and history queries for the SCD Type 2 fund dimension."""
