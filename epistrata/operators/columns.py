"""Column operators: header tidying, condition resolution and merging, recodes and bands.

Name resolution works on table headers (metadata), never on rows, and the row-level
work is a single projection that Catalyst prunes down to the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ISO, is_invalid_date, parse_date
from ..functions.names import (CONDITION_PREFIX, SOURCE_A_PREFIX, SOURCE_B_PREFIX,
                               UNUSED_PREFIXES, bare_name, condition_key, is_condition_column,
                               quote, strip_occurrence)
from ..sources.tables import write_with_quarantine

NULL_LABEL = "null"


def normalised_names(columns: Sequence[str]) -> list[tuple[str, str]]:
    """(original, new) pairs kept by ``normalise_columns``, in table order."""
    kept: list[tuple[str, str]] = []
    seen: set[str] = set()
    for original in columns:
        name = original.strip()
        if name.startswith(UNUSED_PREFIXES):
            continue
        if is_condition_column(name):
            name = strip_occurrence(name)
        if name in seen:
            continue
        seen.add(name)
        kept.append((original, name))
    return kept


def normalise_columns(df: DataFrame) -> DataFrame:
    """Trim headers, drop code-count and other unused columns, strip occurrence suffixes.

    ``B_MEDI__*`` and ``B__*`` columns are dropped, ``BD_MEDI__<name>__<N>`` becomes
    ``BD_MEDI__<name>`` and of clashing names only the first in table order stays.
    """
    return df.select(*[F.col(quote(o)).alias(n) for o, n in normalised_names(df.columns)])


def standard_headers(df: DataFrame, spelling: Mapping[str, str]) -> DataFrame:
    """Rename headers from a source's own spelling, such as ``{":": "__"}`` for ``BD_MEDI:CPRD_COPD:1``."""
    names = []
    for name in df.columns:
        for own, standard in spelling.items():
            name = name.replace(own, standard)
        names.append(name)
    return df.toDF(*names)


def condition_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_condition_column(c.strip())]


# --- condition resolution ------------------------------------------------------


def condition_key_column(col: Column) -> Column:
    """Spark form of :func:`epistrata.functions.names.condition_key`."""
    s = F.upper(F.regexp_replace(F.trim(col), r"__[0-9]+$", ""))
    s = F.regexp_replace(s, r"^BD_MEDI__", "")
    s = F.regexp_replace(s, r"^(CPRDAURUM_|CPRD_)", "")
    return F.regexp_replace(s, "_", "")


def header_frame(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per condition header of each extract: extract, position, column, key."""
    rows = []
    for label, df in extracts.items():
        for pos, name in enumerate(df.columns):
            if is_condition_column(name.strip()):
                rows.append((label, pos, name, condition_key(name)))
    schema = "extract string, position int, column string, key string"
    return spark.createDataFrame(rows, schema)


def select_mapped_conditions(condition_map: DataFrame, headers: DataFrame) -> DataFrame:
    """Resolve each row of a condition map to the condition column of each extract.

    Map headers match case-insensitively (``paper_short_name``, ``gold``, ``aurum``).
    A name from either source matches both: ``keys`` holds the sorted distinct keys of
    the non-empty source names, and ``column`` is the first header (in table order) whose
    key is among them, or NULL when no column matches.
    """
    lower = {c.strip().lower().replace(" ", "_"): c for c in condition_map.columns}
    name_c = F.col(quote(lower["paper_short_name"]))
    sources = [F.col(quote(lower[k])) for k in ("gold", "aurum") if k in lower]
    keyed = condition_map.select(
        name_c.alias("name"),
        F.array_sort(F.array_distinct(F.filter(
            F.array(*[F.when(F.trim(s) != "", condition_key_column(s)) for s in sources]),
            lambda k: k.isNotNull()))).alias("keys"))
    extracts = headers.select("extract").distinct()
    candidates = keyed.crossJoin(F.broadcast(extracts))
    matches = (candidates.alias("m")
               .join(headers.alias("h"),
                     (F.col("m.extract") == F.col("h.extract"))
                     & F.array_contains(F.col("m.keys"), F.col("h.key")), "left")
               .groupBy("m.name", "m.extract", "m.keys")
               .agg(F.min_by(F.col("h.column"), F.col("h.position")).alias("column")))
    return matches.select("name", "extract", "keys", "column")


def select_conditions(requested: DataFrame, headers: DataFrame) -> DataFrame:
    """Resolve requested condition names without a map.

    Per name and extract: the first header equal to the name; else the first equal after
    removing a trailing ``__<digits>`` from both; else the first with the same condition
    key; else NULL. Case matters in the first two steps only.
    """
    def strip(c: Column) -> Column:
        return F.regexp_replace(c, r"__[0-9]+$", "")

    req = requested.select(F.col("requested"))
    tiers = (req.crossJoin(F.broadcast(headers.select("extract").distinct())).alias("r")
             .join(headers.alias("h"), F.col("r.extract") == F.col("h.extract"), "left")
             .select(F.col("r.requested"), F.col("r.extract"), F.col("h.column"), F.col("h.position"),
                     F.when(F.col("h.column") == F.col("r.requested"), 1)
                     .when(strip(F.col("h.column")) == strip(F.col("r.requested")), 2)
                     .when(F.col("h.key") == condition_key_column(F.col("r.requested")), 3)
                     .alias("tier")))
    best = (tiers.groupBy("requested", "extract")
            .agg(F.min_by(F.col("column"),
                          F.when(F.col("tier").isNotNull(),
                                 F.struct(F.col("tier"), F.col("position")))).alias("column")))
    return best


def warn_unmatched(resolved: DataFrame) -> DataFrame:
    """Log a warning for each requested name that has no column in an extract; returns ``resolved``.

    ``resolved`` has a row per name and extract, so this collects a part of a short list.
    """
    for row in resolved.where("column is null").select(resolved.columns[0], "extract").collect():
        logging.getLogger(__name__).warning("no column in extract %s for condition %r", row[1], row[0])
    return resolved


def type_follow_up(df: DataFrame, out_dir: str, dates: Sequence[str] = ("INDEX_DATE", "END_DATE"),
                   strata: Sequence[str] = ("SEX", "AGE_CATEGORY", "REGION", "ETHNICITY")) -> DataFrame:
    """Typed rows of a tidied extract; rows with a follow-up date that is no date go to ``out_dir/quarantine``.

    Dates are parsed strictly, missing strata become a subgroup of their own.
    """
    bad = F.lit(False)
    for c in dates:
        bad = bad | is_invalid_date(F.col(quote(c)))
    events = condition_columns(df)
    typed = fill_strata(type_dates(df.where(~bad), [*dates, *events]), strata)
    return write_with_quarantine(typed, df.where(bad), out_dir).select(*df.columns)


# --- merging sources -----------------------------------------------------------


def source_condition_groups(columns: Sequence[str]) -> list[tuple[str, list[str]]]:
    """Group condition columns by key and name each group.

    The output name is ``BD_`` plus the source-A name without its prefix, or the source-B
    name when only B has the condition. Groups are ordered as the source-A columns, then
    the conditions only source B has. Members keep table order.
    """
    groups: dict[str, list[str]] = {}
    a_name: dict[str, str] = {}
    b_name: dict[str, str] = {}
    other: dict[str, str] = {}
    a_order: list[str] = []
    b_order: list[str] = []
    for c in columns:
        name = c.strip()
        if not is_condition_column(name):
            continue
        k = condition_key(name)
        groups.setdefault(k, []).append(c)
        tail = strip_occurrence(name)[len(CONDITION_PREFIX):]
        upper = tail.upper()
        if upper.startswith(SOURCE_B_PREFIX):
            b_name.setdefault(k, bare_name(name))
            if k not in b_order:
                b_order.append(k)
        elif upper.startswith(SOURCE_A_PREFIX):
            a_name.setdefault(k, bare_name(name))
            if k not in a_order:
                a_order.append(k)
        else:
            other.setdefault(k, bare_name(name))
            if k not in b_order:
                b_order.append(k)
    order = a_order + [k for k in b_order if k not in a_order]
    out = []
    for k in order:
        nm = a_name.get(k) or b_name.get(k) or other.get(k)
        out.append(("BD_" + nm, groups[k]))
    return out


def coalesce_sources(df: DataFrame, output_names: Mapping[str, str] | None = None) -> DataFrame:
    """Merge the source-specific condition columns into one column per condition.

    The value is the first non-NULL among the key's columns in column order (so source
    B, stacked first, wins), text unchanged: not the earliest date. The merged columns
    take the place of the first condition column; other columns keep their order.
    ``output_names`` maps a condition key to a name chosen by a condition map.
    """
    groups = source_condition_groups(df.columns)
    if output_names:
        groups = [(output_names.get(condition_key(members[0]), name), members) for name, members in groups]
    merged = [F.coalesce(*[F.col(quote(m)) for m in members]).alias(name) if len(members) > 1
              else F.col(quote(members[0])).alias(name) for name, members in groups]
    out: list[Column] = []
    placed = False
    for c in df.columns:
        if is_condition_column(c.strip()):
            if not placed:
                out.extend(merged)
                placed = True
            continue
        out.append(F.col(quote(c)))
    return df.select(*out)


def map_conditions(df: DataFrame, mapped: Sequence[tuple[str, Sequence[str]]], prefix: str = "BD_") -> DataFrame:
    """One column per mapped condition in place of the source-specific ones.

    ``mapped`` gives each name and its condition keys. The value is the first non-NULL text
    among the columns with one of the keys, in column order. Names are independent of each
    other, so two may share a column; a name without a column gives a warning and no column.
    """
    sources = [c for c in df.columns if is_condition_column(c.strip())]
    out = [F.col(quote(c)) for c in df.columns if c not in sources]
    for name, keys in mapped:
        members = [F.col(quote(c)) for c in sources if condition_key(c) in keys]
        if members:
            out.append(F.coalesce(*members).alias(prefix + name))
        else:
            logging.getLogger(__name__).warning("no column for mapped condition %r", name)
    return df.select(*out)


def earliest_date(df: DataFrame, composites: Mapping[str, Sequence[str]],
                  drop_members: bool = True) -> DataFrame:
    """Composite conditions as the earliest non-NULL member date.

    A composite with a single member is ignored. Members used by a kept composite are
    dropped when ``drop_members`` is set; composites are appended at the end.
    """
    kept = {name: list(members) for name, members in composites.items() if len(members) > 1}
    members = {m for ms in kept.values() for m in ms}
    cols = [F.col(quote(c)) for c in df.columns if not (drop_members and c in members)]
    cols += [F.least(*[F.col(quote(m)) for m in ms]).alias(name) for name, ms in kept.items()]
    return df.select(*cols)


def compose_level_rules(rules: Sequence[tuple[str, Iterable[str]]]) -> dict[str, str]:
    """Final value of every listed level after applying the rules in order."""
    domain: list[str] = []
    for _, olds in rules:
        for o in olds:
            if o not in domain:
                domain.append(o)
    final = {}
    for value in domain:
        v = value
        for new, olds in rules:
            if v in set(olds):
                v = new
        final[value] = v
    return final


def combine_levels(df: DataFrame, column: str, rules: Sequence[tuple[str, Iterable[str]]]) -> DataFrame:
    """Recode ``column`` by merging listed levels; rules apply in order, so they chain.

    Matching is exact. Values not listed, and NULL, pass through.
    """
    final = compose_level_rules(rules)
    by_target: dict[str, list[str]] = {}
    for old, new in final.items():
        by_target.setdefault(new, []).append(old)
    c = F.col(quote(column))
    expr = None
    for new, olds in by_target.items():
        cond = c.isin(olds)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    recoded = c if expr is None else expr.otherwise(c)
    return df.withColumn(column, recoded)


def parse_int(col: Column) -> Column:
    """The integer a text spells (surrounding white space allowed), else NULL."""
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"),
                  F.regexp_replace(col, r"\s", "").try_cast("int"))


QUINTILE_LABELS = ("Q1 (most deprived)", "Q2", "Q3", "Q4", "Q5 (least deprived)")


def decile_to_quintile(df: DataFrame, source: str = "IMD_DECILE", target: str = "IMD_QUINTILE") -> DataFrame:
    """Deciles 1-2, 3-4, ..., 9-10 to five labelled quintiles; anything else is NULL."""
    labels = F.create_map(*[F.lit(x) for i in range(10) for x in (i + 1, QUINTILE_LABELS[i // 2])])
    return df.withColumn(target, F.try_element_at(labels, parse_int(F.col(quote(source)).cast("string"))))


def threshold_band(df: DataFrame, source: str = "AGE", target: str = "AGE_BINARY",
                   threshold: int = 18) -> DataFrame:
    """Two labels at a threshold: ``Under t`` and ``t and over``; non-integers are NULL."""
    v = F.col(quote(source))
    if not isinstance(df.schema[source].dataType, T.IntegralType):
        v = parse_int(v.cast("string"))
    return df.withColumn(target, F.when(v < threshold, F.lit(f"Under {threshold}"))
                         .when(v >= threshold, F.lit(f"{threshold} and over")))


def fill_strata(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """NULL or empty strata become the text ``null``, a subgroup of its own."""
    repl = {s: F.when(F.col(quote(s)).isNull() | (F.col(quote(s)) == ""), F.lit(NULL_LABEL))
            .otherwise(F.col(quote(s)).cast("string")) for s in strata}
    return df.withColumns(repl)


def type_dates(df: DataFrame, columns: Sequence[str], date_format: str = ISO) -> DataFrame:
    """Strictly parse date columns; text that is no real day in ``date_format`` is NULL.

    They are parsed as one array: a parser for each column would make the generated method too long
    for the JVM to compile, and it would be interpreted for every row.
    """
    texts = F.array(*[F.col(quote(c)) for c in columns])
    parsed = df.withColumn("__dates", F.transform(texts, lambda text: parse_date(text, date_format)))
    return parsed.withColumns({c: F.col("__dates")[i] for i, c in enumerate(columns)}).drop("__dates")
