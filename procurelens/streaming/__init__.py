"""Structured Streaming forms of the cleaning, KPI and alert jobs."""
