"""DataFrame-to-DataFrame operators of the cohort and rate work."""
