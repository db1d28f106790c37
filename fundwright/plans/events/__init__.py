"""Routing of queue messages into events, and reconciliation of those events with trigger runs."""
