"""The main text of web pages, by wrappers inferred from the pages of each host."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import sized_broadcast
from .components import written
from .page_structure import ARTICLE, Page, Wrapper, infer_wrapper, to_text
from .texts import small_batches

SHARES = 256                    # groups that the structures of a host are aligned in, before those groups are
BROADCAST_HOSTS = 20_000        # hosts whose wrappers, a few kB each, are sent to every worker


def host_of(url: F.Column) -> F.Column:
    """The lower-case host of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [to_text(Page(html).nodes) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], names=["host", "structure"])


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each run of rows with the same host and share."""
    key, wrapper = None, ""
    for batch in batches:
        for host, share, structure in zip(*(batch.column(c).to_pylist() for c in ("host", "share", "structure"))):
            if (host, share) == key:
                wrapper = infer_wrapper(iter((wrapper, structure)))
                continue
            if key:
                yield _one_wrapper(key[0], wrapper)
            key, wrapper = (host, share), structure
    if key:
        yield _one_wrapper(key[0], wrapper)


def _one_wrapper(host: str, wrapper: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([host]), pa.array([wrapper])], names=["host", "structure"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``structure``, the wrapper of its pages, from the columns ``host`` and ``html``.

    Equal structures of a host count once, so a host with most of the pages sends few rows on. They
    are aligned in a fixed order and in shares, so that no task has to take all of a host's.
    """
    found = pages.select("host", "html").mapInArrow(_structures, "host string, structure string").distinct()
    for share in (F.pmod(F.xxhash64("structure"), F.lit(SHARES)).cast("int"), F.lit(0)):
        found = (found.withColumn("share", share).repartition("host", "share")
                 .sortWithinPartitions("host", "share", F.length("structure"), "structure")
                 .mapInArrow(_wrappers, "host string, structure string"))
    return found


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's texts of its surest kind, with their slots in the host's wrapper."""
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        parts = []
        for html, structure in zip(batch.column("html").to_pylist(), batch.column("structure").to_pylist()):
            if structure not in wrappers:
                if len(wrappers) > 1000:
                    wrappers.clear()
                wrappers[structure] = Wrapper(structure)
            page = Page(html)
            slots = wrappers[structure].slots_of(page.nodes)
            parts.append([{"slot": slots.get(i, -1), "kind": kind, "text": text, "linked": linked}
                          for i, (kind, text, linked) in enumerate(page.texts) if kind == page.best])
        kept = [batch.column(c) for c in ("page_id", "url", "host")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(parts, pa.list_(pa.struct([("slot", pa.int32()), ("kind", pa.int32()), ("text", pa.string()),
                                                        ("linked", pa.int32())])))], names=["page_id", "url", "host", "parts"])


def extract_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each page: its main text alone.

    Main text is what lies in ``article`` elements, else in ``main``, else in elements named as
    content, else anywhere, outside of menus, headers, footers, adverts, forms, comments and the
    like. Of that, slots of the host's wrapper are left out that hold the same text on most of its
    pages while others differ, and, outside of articles, those that are mostly links. Character
    references are decoded, white space becomes one space, and blocks are joined by one.

    A null or empty page has an empty text. Pages without a usable URL share one wrapper. Rows that
    repeat stay, other columns are ignored, and of an empty table an empty one is returned.
    """
    small_batches(pages.sparkSession)
    named = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), host_of(pages[url_col]).alias("host"),
                         pages[html_col].alias("html"))
    wrappers = sized_broadcast(written(infer_wrappers(named), "wrappers"), BROADCAST_HOSTS)
    id_type = dict(named.dtypes)["page_id"]
    fitted = written(named.join(wrappers, "host").select("page_id", "url", "host", "html", "structure").mapInArrow(
        _fitted, f"page_id {id_type}, url string, host string, parts array<struct<slot: int, kind: int, text: string, linked: int>>"),
        "page-texts")
    template = sized_broadcast(written(template_slots(fitted), "template-slots"), BROADCAST_HOSTS)
    kept = F.filter("parts", lambda p: ~F.array_contains(F.coalesce("template", F.array().cast("array<int>")), p["slot"]))
    text = F.array_join(F.transform(kept, lambda p: p["text"]), " ")
    return (fitted.join(template, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def template_slots(fitted: DataFrame) -> DataFrame:
    """``host`` and ``template``: the slots of its wrapper that hold no page's own text."""
    pages = fitted.select("host", F.xxhash64(F.to_json("parts")).alias("page"), "parts")
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    slots = (pages.select("host", "page", F.inline("parts")).where("slot >= 0").withColumn("words", F.xxhash64("text"))
             .groupBy("host", "slot").agg(
                 F.count("*").alias("n"), F.max("kind").alias("kind"), F.sum("linked").alias("linked"),
                 F.sum(F.length("text")).alias("chars"), (F.min("words") == F.max("words")).alias("same"),
                 (F.min("page") != F.max("page")).alias("pages_differ")))
    links = (F.col("kind") < ARTICLE) & (2 * F.col("linked") > F.col("chars"))
    repeated = F.col("same") & F.col("pages_differ") & (F.col("n") >= 3) & (2 * F.col("n") >= F.col("pages"))
    return (slots.join(sizes, "host").where(links | repeated)
            .groupBy("host").agg(F.array_sort(F.collect_set("slot")).alias("template")))     # no more than a wrapper's slots
