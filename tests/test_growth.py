"""Plans that must hold when the tables grow: what is sorted, and where."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epistrata import session
from epistrata.operators.dedup import aggregated_by, latest_rows
from epistrata.operators.linkage import latest_per_key
from epistrata.plans.batches import write_condition_batches
from epistrata.plans.cohort import CohortInputs, CohortOptions, build_cohort, latest_of_extracts

DAY = dt.datetime(2008, 1, 1)


def explained(df, mode):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode)
    return text.getvalue()


def sorts_before_shuffle(df):
    """Whether rows are sorted on their way to the shuffle; a plan's last lines are its first steps."""
    return "Sort" in explained(df, "simple").rpartition("Exchange hashpartitioning")[2]


@pytest.fixture
def extract(spark):
    rows = [(str(i % 50), "p1", "2000-01-01", "2005-01-01", "F", "40", "4", "2001-01-01", DAY + dt.timedelta(i // 50)) for i in range(200)]
    return spark.createDataFrame(rows, "PATIENT_ID string, PRACTICE_ID string, INDEX_DATE string, END_DATE string, SEX string, "
                                 "AGE string, IMD_DECILE string, BD_MEDI__CPRDAURUM_COPD string, RECEIVED_AT timestamp")


def test_extract_rows_are_not_sorted_before_the_shuffle(extract):
    assert not sorts_before_shuffle(latest_rows(extract, "PATIENT_ID", "RECEIVED_AT"))


def test_lookup_lines_are_not_sorted_before_the_shuffle(spark):
    lines = spark.createDataFrame([(1, "3", 0), (2, "5", 1), (1, "4", 2)], "patid long, imd_decile string, line_no int")
    latest = latest_per_key([lines], "patid", "imd_decile")
    assert not sorts_before_shuffle(latest)
    assert sorted(map(tuple, latest.collect())) == [(1, "4"), (2, "5")]


def test_parts_stay_small_enough_to_sort(spark, extract, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 10)
    parts = session.parts_for(spark, 200)
    assert parts * 10 >= 200 and parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = latest_rows(extract, "PATIENT_ID", "RECEIVED_AT")
    assert re.search(rf"Exchange hashpartitioning\(PATIENT_ID#\d+, {parts}\)", explained(latest, "simple"))
    stored = latest_of_extracts({"B": extract}, CohortOptions())
    assert f"out of {parts}" in explained(stored.groupBy("PATIENT_ID").count(), "formatted")
    assert stored.count() == 50


def test_parts_are_not_put_together_beyond_what_is_sorted_in_memory(extract, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 100)
    parts = session.brought_together(extract, "PATIENT_ID").select(F.spark_partition_id().alias("part"), "PATIENT_ID").collect()
    assert max(Counter(r["part"] for r in parts).values()) <= 100 and len(parts) == 200


def test_patients_with_very_many_rows_are_folded_first(spark):
    df = spark.createDataFrame([(k, i) for k, n in (("often", 30), (None, 20), ("once", 1)) for i in range(n)], "k string, v int")
    found = aggregated_by(df, "k", lambda rows: rows.groupBy("k").agg({"v": "max"}), many=10)
    assert sorted(map(tuple, found.collect()), key=str) == [("often", 29), ("once", 0), (None, 19)]


def test_generated_code_of_the_cohort_is_compiled(spark, extract):
    """The JVM interprets methods of more than 8000 bytes."""
    more = {f"BD_MEDI__CPRDAURUM_X{i}": extract["INDEX_DATE"] for i in range(25)}
    cohort = build_cohort(spark, CohortInputs(None, extract.withColumns(more))).cohort
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explained(cohort, "codegen")))) < 8000
    assert cohort.count() == 50 and cohort.first()["BD_X24"] == dt.date(2000, 1, 1)


def test_condition_batches_are_in_order(spark, tmp_path):
    cohort = spark.createDataFrame([("1", DAY, DAY, DAY, DAY, DAY)], ["PATIENT_ID", "INDEX_DATE", "END_DATE", "BD_A", "BD_B", "BD_C"])
    found = write_condition_batches(spark, cohort, str(tmp_path), batch_size=2).collect()
    assert [tuple(r) for r in found] == [(1, ["BD_A", "BD_B"], 1, 5), (2, ["BD_C"], 1, 4)]
