"""Summaries, enrichment, audits and mart loading for the transaction fact."""
