"""Brokers, their sales channels and the policies that move between them."""
