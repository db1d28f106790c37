"""Contribution and withdrawal analytics on the aggregate fact table."""
