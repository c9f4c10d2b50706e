"""Stage jobs: the cohort build, the rate stages and the whole study."""
