"""Publishable rates kept current as cohort files arrive.

Each micro-batch's crude rates are standardised, compared with Overall and suppressed
in the same version folder, so the publishable tables always describe one consistent
state of the cohort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compare, disclosure, standardise
from ..operators import rates as R
from ..session import newest_complete
from ..study import Study


def publish_stages(weights: DataFrame, study: Study) -> Callable[[DataFrame, str], None]:
    """The stages run on each version: standardise, compare, suppress, label."""
    def run(crude: DataFrame, target: str) -> None:
        spark = crude.sparkSession
        strata = standardise.standardisation_strata(crude, study)
        strata.write.mode("overwrite").parquet(f"{target}/dsr_strata")
        strata = spark.read.parquet(f"{target}/dsr_strata")
        dsr = standardise.standardise(strata, weights, study).select(*standardise.DSR_COLUMNS)
        dsr.write.mode("overwrite").parquet(f"{target}/dsr")
        dsr = spark.read.parquet(f"{target}/dsr")
        compare.inequality_table(dsr, study).write.mode("overwrite").parquet(f"{target}/zscore_results")
        pub = disclosure.suppress_crude(crude.select(*R.CRUDE_COLUMNS), study.threshold)
        pub = pub.withColumn("Condition", disclosure.publication_label(F.col("Condition")))
        pub.write.mode("overwrite").parquet(f"{target}/publish_crude")
        pub_dsr = disclosure.suppress_standardised(dsr, disclosure.case_totals(strata), study.threshold)
        pub_dsr = pub_dsr.withColumn("Condition", disclosure.publication_label(F.col("Condition")))
        pub_dsr.write.mode("overwrite").parquet(f"{target}/publish_dsr")
    return run


def current_publication(spark: SparkSession, out_dir: str, table: str = "publish_crude") -> DataFrame:
    return spark.read.parquet(f"{newest_complete(spark, out_dir.rstrip('/'))}/{table}")
