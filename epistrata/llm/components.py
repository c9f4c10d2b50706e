"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again: short lineage, safe from lost executors."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``links`` (``a``, ``b``).

    In each round every node joins one of its neighbours or stays, whichever comes first in an order
    that is drawn anew, and links are carried over to what the nodes joined. So about half of the
    nodes that still have links vanish per round whatever their numbers are, in long chains, too. No
    component is gathered in one task. Links of a node to itself and links with a null end are ignored.
    """
    left = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        def drawn(node: str, seed: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), node).alias("place"), F.col(node).alias("to"))

        both = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(left.select("b", "a"))
        first = both.groupBy("node").agg(F.min(drawn("near")).alias("near"))
        joined = written(first.select("node", F.least(drawn("node"), "near")["to"].alias("to")), "joined")
        rounds.append(joined)
        ends = (left.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"))
        left = written(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = rounds.pop()
    while rounds:                                               # each round has about half as many nodes as the one before
        later = found.select(F.col("node").alias("to"), F.col("to").alias("final"))
        found = written(rounds.pop().join(later, "to", "left").select("node", F.coalesce("final", "to").alias("to")), "joined")
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(smallest, "to").select("node", "component")
