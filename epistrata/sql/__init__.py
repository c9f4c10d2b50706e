"""Reference SQL for the named jobs, written independently of the Spark plans.

Each ``.sql`` file states one job's result as a query over the input tables registered
as views under their own names. ``cohort.sql`` is the cleaned cohort; the rate
queries read it as the common table ``cohort``. The tests run these statements in
DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose reference SQL reads the cleaned cohort.
OVER_COHORT = ("prepare_cohort", "person_time", "population_at", "overall_incidence", "overall_prevalence",
               "stratified_incidence", "follow_up_periods")


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``, with the cohort as a common table when needed."""
    body = statement(name)
    if name in OVER_COHORT:
        return f"WITH cohort AS (\n{statement('cohort')}\n)\nSELECT * FROM (\n{body}\n)"
    return body


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "cohort" and not n.startswith("_"))
