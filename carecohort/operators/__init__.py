"""Reusable DataFrame operators shared by the indicator and ingestion jobs."""
