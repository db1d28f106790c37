"""Warehouse readers, and writers for the tables that the jobs own."""
