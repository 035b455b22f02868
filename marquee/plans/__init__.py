"""Batch jobs: cleaning, reports, enrichment and publishing."""
