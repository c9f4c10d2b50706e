"""The study's stages, each materialised once as tables in an output folder.

cohort -> crude rates -> standardised rates -> comparison -> publishable tables and the
report. Each stage reads the previous stage's written tables, so lineage stays short
and a lost executor only recomputes from the last written table. Within one Spark
application, a stage over the same input folder and study is written once and reused.
"""

from __future__ import annotations

import threading
import zlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compare, describe, disclosure, protection, standardise
from ..operators import rates as R
from ..operators.charts import error_bars, trend_series
from ..session import file_stamps, new_scratch_path
from ..sources import tables as t
from ..sources.extracts import write_csv_dataset
from ..study import DEFAULT_STUDY, Study
from .cohort import CohortInputs, CohortOptions, build_cohort, cohort_columns, write_cohort

# Table 1 of the standard study: categorical and numeric variables and the arm column.
TABLE1_CATEGORICAL = ("AGE_CATEGORY", "SEX", "REGION", "ETHNICITY", "IMD_QUINTILE")
TABLE1_NUMERIC = ("AGE", "n_admissions", "total_bed_days")
TABLE1_ARM = "AGE_BINARY"
# Tables that are also written as CSV.
CSV_RESULTS = ("inc_crude", "prev_crude", "inc_DSR", "prev_DSR", "zscore_results", "ratios_by_year", "ratios_overall",
               "Publish/inc_crude", "Publish/prev_crude", "Publish/inc_DSR", "Publish/prev_DSR", "report/table1_layout",
               "report/table1_whole")


def write_table(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a result table as Parquet and return it read back (a lineage cut)."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class StudyRun:
    """Stage outputs of one study over one folder of input tables."""

    spark: SparkSession
    tables_dir: str
    study: Study = DEFAULT_STUDY
    out_dir: str | None = None
    cohort_options: CohortOptions = CohortOptions()
    _done: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.out_dir is None:
            self.out_dir = new_scratch_path(self.spark, "study")
        self.out_dir = self.out_dir.rstrip("/")
        self._lock = threading.RLock()

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _once(self, name: str, build):
        with self._lock:
            if name not in self._done:
                self._done[name] = build()
            return self._done[name]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # --- stage 1: cohort --------------------------------------------------------

    def cohort(self) -> DataFrame:
        """The cohort table, with the ``SOURCE`` lineage column."""
        def build():
            inputs = CohortInputs.from_tables(self.spark, self.tables_dir)
            parts = build_cohort(self.spark, inputs, self.cohort_options)
            write_cohort(parts, self.out_dir)
            return True
        self._once("cohort", build)
        return self.table("cohort")

    def cohort_public(self) -> DataFrame:
        c = self.cohort()
        return c.select(*[F.col(f"`{n}`") for n in cohort_columns(c)])

    # --- stage 2: crude rates ----------------------------------------------------

    def crude(self) -> DataFrame:
        """Crude rates of both measures with internal columns (``Levels`` and the sums)."""
        def build():
            crude = R.crude_rates(self.cohort(), self.study)
            written = write_table(crude, self.path("crude_all"))
            write_table(R.measure_table(written, R.INCIDENCE), self.path("inc_crude"), single_file=True)
            write_table(R.measure_table(written, R.PREVALENCE), self.path("prev_crude"), single_file=True)
            return True
        self._once("crude", build)
        return self.table("crude_all")

    def crude_public(self) -> DataFrame:
        return self.crude().select(*R.CRUDE_COLUMNS)

    # --- stage 3: standardised rates ----------------------------------------------

    def weights(self) -> DataFrame:
        return standardise.standard_population_weights(
            t.read_table(self.spark, self.tables_dir, t.STANDARD_POPULATION), self.study)

    def strata(self) -> DataFrame:
        def build():
            write_table(standardise.standardisation_strata(self.crude(), self.study), self.path("dsr_strata"))
            return True
        self._once("strata", build)
        return self.table("dsr_strata")

    def dsr(self) -> DataFrame:
        """Standardised rates of both measures, with the ``cases`` behind each."""
        def build():
            dsr = standardise.standardise(self.strata(), self.weights(), self.study)
            written = write_table(dsr, self.path("dsr_all"))
            for m, name in ((R.INCIDENCE, "inc_DSR"), (R.PREVALENCE, "prev_DSR")):
                write_table(standardise.dsr_file(written, m), self.path(name), True)
            return True
        self._once("dsr", build)
        return self.table("dsr_all")

    def dsr_public(self) -> DataFrame:
        return self.dsr().select(*standardise.DSR_COLUMNS)

    # --- stage 4: comparison -----------------------------------------------------

    def inequality(self, include_groups=None) -> DataFrame:
        """Ratios to Overall; a selection of breakdowns has tables of its own beside the full ones."""
        groups = tuple(sorted(include_groups)) if include_groups else None
        beside = f"_{zlib.crc32(repr(groups).encode()):08x}" if groups else ""

        def build():
            table = compare.inequality_table(self.dsr_public(), self.study, include_groups)
            written = write_table(table, self.path(f"zscore_results{beside}"), True)
            ratios = written.select("Measure", "Group", "Date", "Ratio")
            write_table(compare.ratios_by_year(ratios), self.path(f"ratios_by_year{beside}"), True)
            write_table(compare.ratios_overall(ratios), self.path(f"ratios_overall{beside}"), True)
            return True
        self._once(("inequality", groups), build)
        return self.table(f"zscore_results{beside}")

    # --- stage 5: publishable tables ----------------------------------------------

    def case_totals(self) -> DataFrame:
        return disclosure.case_totals(self.strata())

    def publish(self) -> DataFrame:
        """Publishable crude rates of both measures; standardised tables written beside."""
        def build():
            n = self.study.threshold
            crude = disclosure.suppress_crude(self.crude_public(), n)
            crude = crude.withColumn("Condition", disclosure.publication_label(F.col("Condition")))
            written = write_table(crude, self.path("Publish/crude"))
            for m, name in ((R.INCIDENCE, "inc_crude"), (R.PREVALENCE, "prev_crude")):
                write_table(R.measure_table(written, m), self.path(f"Publish/{name}"), True)
            dsr = disclosure.suppress_standardised(self.dsr_public(), self.case_totals(), n)
            dsr = dsr.withColumn("Condition", disclosure.publication_label(F.col("Condition")))
            written_dsr = write_table(dsr, self.path("Publish/dsr"))
            for m, name in ((R.INCIDENCE, "inc_DSR"), (R.PREVALENCE, "prev_DSR")):
                write_table(standardise.dsr_file(written_dsr, m), self.path(f"Publish/{name}"), True)
            return True
        self._once("publish", build)
        return self.table("Publish/crude")

    def suppressed_crude(self) -> DataFrame:
        """Crude rates with small counts blanked, and the ``Levels`` of each subgroup."""
        return disclosure.suppress_crude(self.crude().select(*R.CRUDE_COLUMNS, "Levels"), self.study.threshold)

    def protect(self) -> DataFrame:
        """Crude rates in which no blanked count can be worked out from the totals."""
        def build():
            found = protection.protect_crude(self.suppressed_crude(), self.study.breakdowns)
            written = write_table(found.drop("Levels"), self.path("Protected/crude"))
            for m, name in ((R.INCIDENCE, "inc_crude"), (R.PREVALENCE, "prev_crude")):
                write_table(R.measure_table(written, m), self.path(f"Protected/{name}"))
            return True
        self._once("protect", build)
        return self.table("Protected/crude")

    # --- stage 6: report -----------------------------------------------------------

    def masked_cohort(self) -> DataFrame:
        return describe.mask_missing(self.cohort_public(), list(TABLE1_CATEGORICAL))

    def whole_table_one(self) -> DataFrame:
        """Table 1 of the whole cohort, without arms and tests."""
        def build():
            everyone = F.lit("all").alias("everyone")
            cat = describe.categorical_summary(self.masked_cohort().select("*", everyone), TABLE1_CATEGORICAL, "everyone")
            num = describe.numeric_summary(self.cohort_public().select("*", everyone), TABLE1_NUMERIC, "everyone")
            table = describe.table_one_layout(cat, num, [*TABLE1_CATEGORICAL, *TABLE1_NUMERIC], ["all"])
            write_table(table.withColumnsRenamed({"Missing_1": "Missing", "Count_1": "Count"}), self.path("report/table1_whole"))
            return True
        self._once("whole_table_one", build)
        return self.table("report/table1_whole")

    def write_csv_results(self) -> str:
        """Every result table as CSV with a header, in the folder that is returned."""
        def build():
            self.run_all()
            for name in CSV_RESULTS:
                write_csv_dataset(self.table(name), self.path(f"csv/{name}"))
            return True
        self._once("csv", build)
        return self.path("csv")

    def report(self) -> DataFrame:
        """Table 1 figures, tests and chart data; returns the categorical summary.

        The tests need two arms; a cohort with one, such as adults alone, has Table 1 without them.
        """
        def build():
            masked = self.masked_cohort()
            self.whole_table_one()
            cat = write_table(describe.categorical_summary(masked, TABLE1_CATEGORICAL, TABLE1_ARM),
                              self.path("report/categorical_summary"), True)
            num = write_table(describe.numeric_summary(self.cohort_public(), TABLE1_NUMERIC, TABLE1_ARM),
                              self.path("report/numeric_summary"), True)
            chi = write_table(describe.chi_square(masked, TABLE1_CATEGORICAL, TABLE1_ARM),
                              self.path("report/chi_square"), True)
            arms = describe.arms_of(masked, TABLE1_ARM)
            tt = (describe.t_test(self.cohort_public(), TABLE1_NUMERIC, TABLE1_ARM) if len(arms) == 2
                  else self.spark.createDataFrame([], "variable string, statistic double, df long, p_value double"))
            tt = write_table(tt, self.path("report/t_test"), True)
            p_values = chi.select("variable", "p_value").union(tt.select("variable", "p_value"))
            write_table(describe.table_one_layout(cat, num, [*TABLE1_CATEGORICAL, *TABLE1_NUMERIC], arms, p_values),
                        self.path("report/table1_layout"))
            write_table(describe.table_one(cat, num, chi, tt), self.path("report/table1"), True)
            for kind, rates in (("crude", self.crude_public()), ("standardised", self.dsr_public())):
                shown = None if kind == "crude" else [n for n, _ in self.study.standard_breakdowns]
                series = trend_series(rates, shown) if shown else trend_series(rates)
                for m in (R.INCIDENCE, R.PREVALENCE):
                    s = write_table(series.where(F.col("Measure") == m),
                                    self.path(f"report/trend_{kind}_{m.lower()}"), True)
                    write_table(error_bars(s), self.path(f"report/error_bars_{kind}_{m.lower()}"), True)
            return True
        self._once("report", build)
        return self.table("report/categorical_summary")

    def run_all(self) -> list[tuple[str, str]]:
        self.cohort()
        self.crude()
        self.dsr()
        self.inequality()
        self.publish()
        self.report()
        return [(name, self.path(name)) for name in (
            "cohort", "quarantine", "link_stats", "inc_crude", "prev_crude", "inc_DSR", "prev_DSR",
            "zscore_results", "ratios_by_year", "ratios_overall", "Publish/inc_crude", "Publish/prev_crude",
            "Publish/inc_DSR", "Publish/prev_DSR", "report/table1", "report/categorical_summary",
            "report/numeric_summary", "report/chi_square", "report/t_test")]


_RUNS: dict = {}
_RUNS_LOCK = threading.Lock()


def study_run(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY,
              cohort_options: CohortOptions = CohortOptions()) -> StudyRun:
    """The shared run of ``study`` over ``tables_dir`` in this Spark application, as long as the files stay the same."""
    key = (spark.sparkContext.applicationId, file_stamps(spark, tables_dir), study, cohort_options)
    with _RUNS_LOCK:
        if key not in _RUNS:
            _RUNS[key] = StudyRun(spark, tables_dir.rstrip("/"), study, cohort_options=cohort_options)
        return _RUNS[key]
