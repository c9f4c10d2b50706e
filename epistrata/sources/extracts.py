"""Extract readers and CSV conversion.

Extracts arrive as delimited text or Parquet. Every raw column is text: nothing is
inferred, so a malformed date or an ``NA`` age reaches the cleaning steps verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import quote
from .tables import blank_to_null


def read_parquet_extract(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet extract; the empty string becomes NULL in every text column."""
    return blank_to_null(spark.read.parquet(path))


def read_csv_extract(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                     delimiter: str = ",") -> DataFrame:
    """Read delimited text with a header, every column as text.

    Only an empty field is NULL; ``NA``, white space and malformed dates are kept.
    Header names are trimmed of surrounding white space. ``columns`` picks (by trimmed
    name) the columns to keep, in the order given; the scan reads only those.
    """
    raw = (spark.read
           .option("header", True)
           .option("inferSchema", False)
           .option("sep", delimiter)
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", True)
           .option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", None)
           .option("emptyValue", None)
           .csv(path))
    trimmed = {f.name.strip(): f.name for f in raw.schema.fields}
    wanted = list(columns) if columns is not None else list(trimmed)
    missing = [c for c in wanted if c not in trimmed]
    if missing:
        raise ValueError(f"columns not in the header: {missing}")
    out = raw.select(*[F.col(quote(trimmed[c])).cast("string").alias(c) for c in wanted])
    return blank_to_null(out)


def write_csv_dataset(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV dataset with a header that other tools can read.

    Dates as ``yyyy-mm-dd``, timestamps as ISO 8601 with offset, NULL as an empty field;
    fields holding the delimiter, quotes or line breaks are quoted with doubled quotes.
    """
    (df.write.mode(mode)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", None)
     .option("emptyValue", '""')
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back a CSV dataset written by ``write_csv_dataset``, every column as text.

    A quoted empty field is the empty string and an unquoted one NULL. Spark's reader takes both
    for NULL, so it is told to return a mark for the quoted one.
    """
    schema = ", ".join(f"{quote(c)} string" for c in columns)
    empty = "\u0001empty\u0001"
    rows = (spark.read
            .schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("emptyValue", empty)
            .option("multiLine", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))
    return rows.select(*[F.when(F.col(quote(c)) == empty, "").otherwise(F.col(quote(c))).alias(c) for c in columns])
