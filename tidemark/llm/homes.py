"""Compare all documents that share a key, without a row for each pair.

Documents that share keys, such as rare shingles or bands of a sketch, may be alike. Large
families share many keys, so comparing key by key would meet the same pairs again and again.
Here each document goes to its *home*, the most common of its keys. Two homes are compared
once if any key stands in both. A home is dealt to parts of bounded size, and each pair of
parts is compared in one task, which only returns the links that join its groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import cut_lineage

#: Documents in one part of a home; two parts are compared in one task.
PART_ROWS = 500

CELL = ["home", "part", "home2", "part2"]


class Groups:
    """Groups of numbers from 0 that grow as links join them."""

    def __init__(self, n: int):
        self._root = list(range(n))
        self.links: list[tuple[int, int]] = []
        self.count = n

    def find(self, i: int) -> int:
        root = self._root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        if a != b:
            self._root[b] = a
            self.links.append((i, j))
            self.count -= 1


def find_homes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where documents go, from rows of ``doc, key``: ``doc, home, part``, and the parts to compare.

    Documents that share no key are left out. The second table has ``home, part, home2,
    part2``: two parts, or one with itself.
    """
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = cut_lineage(rows.join(sizes, "key"), "keys")
    homes = rows.groupBy("doc").agg(F.max_by("key", F.struct("n", "key")).alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("long").alias("parts"))
    placed = homes.join(parts, "home").withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts"))).drop("parts")

    # few homes share a key: each of their documents has a more common one to go by
    met = rows.join(homes, "doc").select("key", "home").distinct()
    several = met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    met = met.join(several, "key")
    pairs = met.join(met.withColumnRenamed("home", "home2"), "key").filter("home < home2").select("home", "home2")
    own = parts.select("home", F.col("home").alias("home2"))
    pairs = pairs.distinct().unionByName(own).join(parts, "home")
    pairs = pairs.join(parts.select(F.col("home").alias("home2"), F.col("parts").alias("parts2")), "home2")
    pairs = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.withColumn("part2", F.explode(F.sequence(F.lit(0), F.col("parts2") - 1)))
    return placed, pairs.filter("home < home2 OR part <= part2").select(CELL)


def compare_homes(
    members: DataFrame, pairs: DataFrame, link: Callable[[list, int], Sequence[tuple[int, int]]]
) -> DataFrame:
    """``a, b``: linked documents, as many as join each group.

    ``members`` has ``doc, home, part, body``. ``link(bodies, n)`` gets the bodies of two
    parts, the first ``n`` from one of them (all, if a part is compared with itself), and
    returns links by their places in the list.
    """
    left = members.join(pairs, ["home", "part"]).select(*CELL, F.lit(0).alias("side"), "doc", "body")
    others = pairs.filter("home < home2 OR part < part2")
    theirs = members.select(F.col("home").alias("home2"), F.col("part").alias("part2"), "doc", "body")
    right = theirs.join(others, ["home2", "part2"]).select(*CELL, F.lit(1).alias("side"), "doc", "body")

    def compare(table: pa.Table) -> pa.Table:
        sides = table.column("side").to_numpy()
        order = pa.array(np.argsort(sides, kind="stable"))
        docs = table.column("doc").take(order)
        links = link(table.column("body").take(order).to_pylist(), int((sides == 0).sum()))
        ends = [docs.take(pa.array([ends[k] for ends in links], pa.int64())) for k in (0, 1)]
        return pa.table(ends, ["a", "b"])

    kind = members.schema["doc"].dataType.simpleString()
    return left.unionByName(right).groupBy(*CELL).applyInArrow(compare, f"a {kind}, b {kind}")
