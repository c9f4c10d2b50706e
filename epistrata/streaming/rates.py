"""Crude rates kept current as cohort files arrive.

The stream runs the same aggregate as the batch rate work (``cell_aggregate``): one row
per condition and finest strata, with the study dates as sum columns. Its state is
therefore bounded by the number of cells, not by patients, and Spark's checkpoint
(offsets plus state store) guarantees each file is counted once across stops and
restarts. After each micro-batch the complete cell table, which is small, is rolled
up into rates and written as a new version named after the batch id, so a replayed
batch rewrites its own version and readers always take the newest complete one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import rates as R
from ..session import mark_complete, newest_complete
from ..study import DEFAULT_STUDY, Study

VERSION_PREFIX = "batch_"


def version_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{VERSION_PREFIX}{batch_id:09d}"


def start_incremental_rates(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                            checkpoint_dir: str, study: Study = DEFAULT_STUDY,
                            conditions: Sequence[str] | None = None,
                            breakdowns: Sequence[Sequence[str]] | None = None,
                            on_batch: Callable[[DataFrame, str], None] | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream over cohort files under ``source``; rates go to ``out_dir``.

    ``on_batch(rates, version_dir)`` runs after the rates of a batch are written, for
    further stages (standardisation, suppression) on the same version.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    conditions = list(conditions) if conditions is not None else R.condition_columns_of(rows)
    breakdowns = [tuple(b) for b in (study.breakdowns if breakdowns is None else breakdowns)]
    wide = R.cell_aggregate(rows, study, conditions, R.strata_union(breakdowns))

    def write_batch(cells: DataFrame, batch_id: int) -> None:
        cells = cells.persist()
        try:
            target = version_path(out_dir, batch_id)
            rates = R.rates_from_cell_aggregate(cells, study, breakdowns)
            rates.write.mode("overwrite").parquet(f"{target}/crude")
            if on_batch is not None:
                on_batch(spark.read.parquet(f"{target}/crude"), target)
            mark_complete(spark, target)
        finally:
            cells.unpersist()

    writer = (wide.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{newest_complete(spark, out_dir.rstrip('/'))}/crude")
