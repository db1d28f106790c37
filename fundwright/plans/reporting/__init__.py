"""Reporting tables that dashboards query through the SQL catalog."""
