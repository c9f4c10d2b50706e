"""Study configuration: dates, calendar step, breakdowns, constants and exclusions.

A ``Study`` is immutable and plain data, so it can be built from a config file, passed
to every stage and compared in tests. Defaults describe the standard study: yearly
incidence over 2001-2003, prevalence on each 1 July, rates per 100,000 with 95% limits.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from .functions.dates import calendar_boundaries

# Breakdowns of the standard study: single and composite stratifications.
DEFAULT_BREAKDOWNS: tuple[tuple[str, ...], ...] = (
    ("SEX",),
    ("AGE_CATEGORY",),
    ("REGION",),
    ("IMD_QUINTILE",),
    ("AGE_CATEGORY", "SEX"),
    ("AGE_CATEGORY", "SEX", "REGION"),
    ("AGE_CATEGORY", "SEX", "IMD_QUINTILE"),
)

# Standardisation breakdowns: name -> crude breakdown columns, age and sex first.
DEFAULT_STANDARD_BREAKDOWNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Overall", ("AGE_CATEGORY", "SEX")),
    ("region", ("AGE_CATEGORY", "SEX", "REGION")),
    ("deprivation", ("AGE_CATEGORY", "SEX", "IMD_QUINTILE")),
)

# Standard population age bands: edges [lo, hi) and their labels, in order.
DEFAULT_AGE_EDGES: tuple[int, ...] = (0, 16, 30, 40, 50, 60, 70, 80, 115)
DEFAULT_AGE_LABELS: tuple[str, ...] = ("0-16", "17-30", "31-40", "41-50", "51-60", "61-70", "71-80", "81+")

OVERALL = "Overall"


@dataclasses.dataclass(frozen=True)
class Study:
    """Everything that defines a rate study apart from the cohort itself."""

    incidence_start: dt.date = dt.date(2001, 1, 1)
    incidence_end: dt.date = dt.date(2003, 12, 31)
    prevalence_start: dt.date = dt.date(2001, 7, 1)
    prevalence_end: dt.date = dt.date(2003, 12, 31)
    step_years: int = 1
    step_months: int = 0
    step_days: int = 0
    per: float = 100_000.0
    alpha: float = 0.05
    # Person-time added for every row not at risk in a period.
    not_at_risk_constant: float = 1e-8
    # Count events after END_DATE as incident when they fall in the period of exit.
    count_events_after_exit: bool = True
    index_col: str = "INDEX_DATE"
    end_col: str = "END_DATE"
    breakdowns: tuple[tuple[str, ...], ...] = DEFAULT_BREAKDOWNS
    standard_breakdowns: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_STANDARD_BREAKDOWNS
    age_edges: tuple[int, ...] = DEFAULT_AGE_EDGES
    age_labels: tuple[str, ...] = DEFAULT_AGE_LABELS
    # Levels left out of standardisation: sex, age band, and whole subgroups.
    excluded_sexes: tuple[str, ...] = ("I", "null")
    excluded_ages: tuple[str, ...] = ("null",)
    excluded_subgroups: tuple[str, ...] = ("Ireland",)
    # Published counts must exceed this.
    threshold: int = 10

    def incidence_periods(self) -> list[tuple[dt.date, dt.date]]:
        """Consecutive ``[a, b)`` periods; a trailing partial period is dropped."""
        b = calendar_boundaries(self.incidence_start, self.incidence_end,
                                self.step_years, self.step_months, self.step_days)
        return list(zip(b[:-1], b[1:]))

    def prevalence_dates(self) -> list[dt.date]:
        return calendar_boundaries(self.prevalence_start, self.prevalence_end,
                                   self.step_years, self.step_months, self.step_days)

    def with_(self, **changes) -> "Study":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_mapping(cls, config: dict) -> "Study":
        """A study from a parsed config file (YAML or JSON): ISO dates, lists for tuples.

        ``breakdowns`` items are a column name or a list of names; ``standard_breakdowns``
        maps a name to its columns. Unknown keys are an error.
        """
        fields = {f.name for f in dataclasses.fields(cls)}
        unknown = set(config) - fields
        if unknown:
            raise ValueError(f"unknown study settings: {sorted(unknown)}")
        values = {}
        for key, value in config.items():
            if key.endswith(("_start", "_end")) and isinstance(value, str):
                value = dt.date.fromisoformat(value)
            elif key == "breakdowns":
                value = tuple((b,) if isinstance(b, str) else tuple(b) for b in value)
            elif key == "standard_breakdowns":
                items = value.items() if isinstance(value, dict) else value
                value = tuple((name, tuple(cols)) for name, cols in items)
            elif isinstance(value, list):
                value = tuple(value)
            values[key] = value
        return cls(**values)


DEFAULT_STUDY = Study()
MONTHLY_STUDY = Study(step_years=0, step_months=1)
