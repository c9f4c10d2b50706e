"""Structured Streaming forms of the rate work and of the cohort table."""
