"""Disclosure control of totals: which blanked counts can be worked out, and what to blank besides.

Published counts hang together: each cell of a breakdown is the sum of the cells, in any
breakdown with all its columns and more, that share its values. So a blanked count can often be
worked out from its total and the other parts. All sums of one measure, condition and date form
a network of their own with one node per published cell. Networks are independent, so Spark
deals them out to tasks; their size depends on the breakdowns, never on the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..study import OVERALL

NETWORK_KEYS = ["Measure", "Condition", "Date"]
# Nothing is known about a blanked count beyond its being a whole number from 0.
ENDLESS = float("inf")


class SumNetwork:
    """The cells of one measure, condition and date, and the sums that tie them together.

    Ranges are arrays with one number per cell and a last one for combinations without a row,
    whose count is 0.
    """

    def __init__(self, cells: Sequence[tuple[str, Sequence[str]]], breakdowns: Sequence[Sequence[str]]):
        columns = {", ".join(b) if b else OVERALL: tuple(b) for b in [(), *breakdowns]}
        places: dict[str, dict[tuple, int]] = {group: {} for group in columns}
        for place, (group, levels) in enumerate(cells):
            places[group][tuple(levels)] = place
        self.size = len(cells)
        part, equation, total = [], [], []
        for whole, own in columns.items():
            for finer, more in columns.items():
                if finer == whole or not set(own) <= set(more) or not places[finer]:
                    continue
                at = [more.index(c) for c in own]
                number = {values: len(total) + i for i, values in enumerate(places[whole])}
                total += places[whole].values()
                for levels, place in places[finer].items():
                    values = tuple(levels[i] for i in at)
                    if values not in number:                    # parts of a total without a row are all 0
                        number[values] = len(total)
                        total.append(self.size)
                    part.append(place)
                    equation.append(number[values])
        self.part, self.equation, self.total = (np.array(x, dtype=np.int64) for x in (part, equation, total))
        self.depth = np.array([len(columns[group]) for group, _ in cells], dtype=np.int64)

    def ranges(self, counts: np.ndarray, blanked: np.ndarray, most: float = ENDLESS) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest value each cell can have, given the counts that are not blanked."""
        low = np.append(np.where(blanked, 0.0, counts), 0.0)
        high = np.append(np.where(blanked, most, counts), 0.0)
        while True:
            new = self._narrowed(low, high)
            if (new[0] > new[1]).any():
                raise ValueError("the published counts contradict each other")
            if (new[0] == low).all() and (new[1] == high).all():
                return low[:-1], high[:-1]
            low, high = new

    def _narrowed(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each range cut to what the others of its sums allow."""
        part, equation, total, n = self.part, self.equation, self.total, len(self.total)
        endless = np.isinf(high[part])
        finite = np.where(endless, 0.0, high[part])
        least = np.bincount(equation, low[part], n)
        most, open_ends = np.bincount(equation, finite, n), np.bincount(equation, endless, n)
        others_most = np.where(open_ends[equation] > endless, ENDLESS, most[equation] - finite)
        new_low, new_high = low.copy(), high.copy()
        np.maximum.at(new_low, total, least)
        np.minimum.at(new_high, total, np.where(open_ends > 0, ENDLESS, most))
        np.maximum.at(new_low, part, low[total][equation] - others_most)
        np.minimum.at(new_high, part, high[total][equation] - (least[equation] - low[part]))
        return new_low, new_high

    def worked_out(self, counts: np.ndarray, blanked: np.ndarray) -> np.ndarray:
        low, high = self.ranges(counts, blanked)
        return blanked & (low == high)

    def further_blanks(self, counts: np.ndarray, small: np.ndarray) -> np.ndarray:
        """Cells to blank besides the ``small`` ones, so that none of those can be worked out.

        Sums that give a blanked count away get another blank, the one that serves most of them
        and has the smallest count, until no small count can be worked out. Then each is taken back
        that isn't needed, totals and large counts first. Blanks only ever widen ranges, so what
        was needed once stays needed, and in the end none can be spared.
        """
        blanked = small.copy()
        while (known := self.worked_out(counts, blanked))[small].any():
            known = np.append(known, False)
            weak = known[self.total]
            weak[self.equation[known[self.part]]] = True
            chosen = self._cover(weak, counts, blanked)
            if not chosen:                                      # nothing left to blank beside them
                blanked[:] = True
                break
            blanked[chosen] = True
        extra = np.flatnonzero(blanked & ~small)
        for cell in extra[np.lexsort((-counts[extra], self.depth[extra]))]:
            blanked[cell] = False
            if self.worked_out(counts, blanked)[small].any():
                blanked[cell] = True
        return blanked & ~small

    def _cover(self, weak: np.ndarray, counts: np.ndarray, blanked: np.ndarray) -> list[int]:
        """Published cells, few and small, of which every ``weak`` sum with any holds one."""
        weak, chosen = weak.copy(), []
        free = np.append(~blanked, False)
        for cells, sums in ((self.part, self.equation), (self.total, np.arange(len(self.total)))):
            while True:                                         # parts first: totals matter more to readers
                serves = np.bincount(cells, weak[sums], self.size + 1) * free
                best = np.flatnonzero(serves == serves.max())
                if serves[best[0]] == 0:
                    break
                cell = int(best[np.argmin(counts[best])])
                chosen.append(cell)
                free[cell] = False
                weak[self.equation[self.part == cell]] = False
                weak[self.total == cell] = False
        return chosen


def _network(table: pa.Table, breakdowns: Sequence[Sequence[str]]) -> tuple[SumNetwork, np.ndarray, np.ndarray]:
    """A network, its counts (0 where blanked) and which of them are blanked."""
    network = SumNetwork(list(zip(table["Group"].to_pylist(), table["Levels"].to_pylist())), breakdowns)
    counts = table["Numerator"].combine_chunks()
    return network, counts.fill_null(0).to_numpy(zero_copy_only=False).astype(np.float64), np.asarray(counts.is_null())


def _per_network(suppressed: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on each network's table; a set number of tasks, as few rows can mean much work."""
    tasks = int(suppressed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return suppressed.repartition(tasks, *NETWORK_KEYS).groupBy(*NETWORK_KEYS).applyInArrow(work, schema)


def disclosure_audit(suppressed: DataFrame, breakdowns: Sequence[Sequence[str]], threshold: int) -> DataFrame:
    """The range in which a reader can place each blanked count of the published crude tables.

    ``suppressed`` has the columns of the crude rates with ``Levels``, small counts blanked. A
    blanked count lies between 0 and ``threshold``; ``min_cases`` and ``max_cases`` are what the
    sums leave of that, and ``disclosed`` says that they leave a single value.
    """
    def audit(table: pa.Table) -> pa.Table:
        network, counts, blanked = _network(table, breakdowns)
        low, high = network.ranges(counts, blanked, threshold)
        found = table.select(["Measure", "Condition", "Group", "Subgroup", "Date"])
        for name, values in (("min_cases", low), ("max_cases", high)):
            found = found.append_column(name, pa.array(values.astype(np.int64)))
        return found.append_column("disclosed", pa.array(low == high)).filter(pa.array(blanked))

    cells = suppressed.select("Measure", "Condition", "Group", "Subgroup", "Date", "Levels", "Numerator")
    return _per_network(cells, audit, "Measure string, Condition string, Group string, Subgroup string, Date date, "
                                      "min_cases long, max_cases long, disclosed boolean")


def protect_crude(suppressed: DataFrame, breakdowns: Sequence[Sequence[str]]) -> DataFrame:
    """``suppressed`` with further counts blanked, so that no count blanked there can be worked out.

    ``secondary`` marks the rows blanked here: their count, rate and limits are NULL. None of them
    can be spared, and tables that are safe already gain none.
    """
    names = [c for c in suppressed.columns if c != "secondary"]

    def protect(table: pa.Table) -> pa.Table:
        network, counts, blanked = _network(table, breakdowns)
        return table.append_column("secondary", pa.array(network.further_blanks(counts, blanked)))

    types = dict(suppressed.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in names), "secondary boolean"])
    found = _per_network(suppressed.select(*names), protect, schema)
    return found.withColumns({c: F.when(~F.col("secondary"), F.col(c)) for c in ("Numerator", "Rate", "Lower_CI", "Upper_CI")})
