"""Reading the input tables of a study from one folder of Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import quote

EXTRACT_A = "extract_a"
EXTRACT_B = "extract_b"
PRACTICE_MIGRATIONS = "practice_migrations"
HOSPITAL_RECORDS = "hospital_records"
PATIENT_DEPRIVATION = "patient_deprivation"
PRACTICE_DEPRIVATION = "practice_deprivation"
STANDARD_POPULATION = "standard_population"
CONDITION_MAP = "condition_map"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def blank_to_null(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Turn the empty string into NULL in every text column ``but`` some; other values and types keep."""
    cols = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        if f.dataType.simpleString() == "string" and f.name not in but:
            c = F.when(c != F.lit(""), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_with_quarantine(kept: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/kept`` and ``out_dir/quarantine``, log how many rows were held back, and read the kept ones."""
    spark, out_dir = kept.sparkSession, out_dir.rstrip("/")
    kept.write.parquet(f"{out_dir}/kept")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    held = spark.read.parquet(f"{out_dir}/quarantine").count()
    if held:
        logging.getLogger(__name__).warning("%d rows in quarantine: %s/quarantine", held, out_dir)
    return spark.read.parquet(f"{out_dir}/kept")
