"""Balanced shards that keep linked documents together, by label propagation.

Documents with equal texts are linked. Every document starts in a shard picked by
hash. Then, round by round, linked documents move to the shard where most of their
neighbours are, as far as that shard has room or gives up as many. All of it is joins
and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import ranks
from tidemark.llm.ranks import with_rank
from tidemark.operators.scan import CHUNK, SUM, cut_lineage, prefix_scan

#: Rounds after which the remaining moves are too few to matter.
MOST_ROUNDS = 12


def _pick(values: list, at: str | F.Column) -> F.Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.col(at) if isinstance(at, str) else at)


def _held(placed: DataFrame, shards: int) -> list[int]:
    held = dict(placed.groupBy("shard").agg(F.sum("n")).collect())  # one row for each shard
    return [held.get(s, 0) for s in range(shards)]


def _flows(wanted: dict[tuple[int, int], int], free: list[int]) -> list[float]:
    """The share of the wishes from each shard to each other that can come true at once.

    What comes to a shard is at most its free room and what leaves it.
    """
    shards = range(len(free))
    flow = [[float(wanted.get((s, t), 0)) for t in shards] for s in shards]
    for _ in range(100):
        for t in shards:
            come, most = sum(row[t] for row in flow), max(0, free[t]) + sum(flow[t])
            if come > most:
                for row in flow:
                    row[t] *= most / come
    return [flow[s][t] / wanted[s, t] if (s, t) in wanted else 0.0 for s in shards for t in shards]


def _place_giants(placed: DataFrame, room: list[int]) -> tuple[DataFrame, DataFrame | None]:
    """Let links larger than a shard fill whole shards, and take that from ``room``.

    Returns the other links, and the places of the giants; there are fewer than shards.
    """
    sizes = placed.groupBy("link").agg(F.sum("n").alias("n")).filter(F.col("n") > min(room))
    giants, places = sizes.orderBy(F.desc("n"), "link").collect(), F.lit(None)
    if not giants or not min(room):
        return placed, None
    for link, n in giants:
        parts = []
        while n:
            s = room.index(max(room))
            parts.append(F.struct(F.lit(s).alias("shard"), F.lit(min(n, room[s])).cast("long").alias("n")))
            n, room[s] = n - min(n, room[s]), room[s] - min(n, room[s])
        places = F.coalesce(places, F.when(F.col("link") == link, F.array(*parts)))
    is_giant = F.col("link").isin([link for link, _ in giants])
    return placed.filter(~is_giant), placed.filter(is_giant).select("link").distinct().select("link", F.inline(places))


def _propagate(placed: DataFrame, room: list[int]) -> DataFrame:
    """Move members of each link between shards: ``link, shard, n``.

    Members of a link are alike, so a round works on their number in each shard. They
    go where most of them are; equal numbers are decided by hash, anew each round, so
    that about as many leave a shard as come. Where more want to come than a shard's
    ``room`` allows, each link moves its share.
    """
    shards = len(room)
    for turn in range(MOST_ROUNDS):
        # a little more than there is room, or the last links would wait for each other; ``_fit`` evens it out
        free = [r + -(-r // 20) - h for r, h in zip(room, _held(placed, shards))]
        order = F.struct(_pick(room, "shard") > 0, "n", F.xxhash64("link", "shard", F.lit(turn)))
        wishes = placed.join(placed.groupBy("link").agg(F.max_by("shard", order).alias("to")), "link")
        moves = F.col("to") != F.col("shard")
        counts = wishes.filter(moves).groupBy("shard", "to").agg(F.sum("n")).collect()  # one row for each two shards
        if not counts:
            break
        share = _pick(_flows({(s, t): n for s, t, n in counts}, free), F.col("shard") * shards + F.col("to"))
        luck = F.pmod(F.xxhash64("link", "shard", F.lit(-1 - turn)), F.lit(1 << 20)) / float(1 << 20)
        moved = F.least("n", F.floor(F.col("n") * share + luck))
        wishes = wishes.withColumn("moved", F.when(moves, moved).otherwise(0))
        parts = F.array(
            F.struct(F.col("shard").alias("shard"), (F.col("n") - F.col("moved")).alias("n")),
            F.struct(F.col("to").alias("shard"), F.col("moved").alias("n")),
        )
        placed = wishes.select("link", F.inline(parts)).filter("n > 0")
        placed = cut_lineage(placed.groupBy("link", "shard").agg(F.sum("n").alias("n")), "placed")
    return placed


def _fit(placed: DataFrame, room: list[int], total: int) -> DataFrame:
    """Move what is above a shard's ``room`` to others, link by link, so that few links are cut."""
    shards = len(room)
    held = _held(placed, shards)
    if all(h <= r for h, r in zip(held, room)):
        return placed
    chunk = F.pmod(F.xxhash64("link"), F.lit(max(1, total // ranks.ROWS_PER_CHUNK)))

    def summed(rows: DataFrame, key: str) -> DataFrame:
        return prefix_scan(rows.withColumn(CHUNK, chunk), [key], ["link"], {"until": (SUM, F.col("n"))})

    above = F.greatest(F.lit(0), F.least(F.col("n"), F.col("until") - _pick(room, "shard")))
    parted = cut_lineage(summed(placed, "shard").select("link", "shard", "n", above.alias("above")), "parted")
    stay = parted.select("link", "shard", (F.col("n") - F.col("above")).alias("n"))
    surplus = parted.groupBy("link").agg(F.sum("above").alias("n")).filter("n > 0").withColumn("all", F.lit(0))
    parts, first = [], 0
    for s in range(shards):
        last = first + max(0, room[s] - held[s])
        inside = F.least(F.col("until"), F.lit(last)) - F.greatest(F.col("until") - F.col("n"), F.lit(first))
        parts.append(F.struct(F.lit(s).alias("shard"), inside.cast("long").alias("n")))
        first = last
    moved = summed(surplus, "all").select("link", F.inline(F.array(*parts)))
    both = stay.unionByName(moved).filter("n > 0")
    return cut_lineage(both.groupBy("link", "shard").agg(F.sum("n").alias("n")), "placed")


def _even_out(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Move surplus documents, unlinked ones first, so that sizes differ by one at most."""
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    ranked = cut_lineage(with_rank(rows, ["shard", "linked"], total), "ranked")
    held = {(s, linked): n for s, linked, n in ranked.groupBy("shard", "linked").count().collect()}
    linked = [held.get((s, True), 0) for s in range(shards)]
    loose = [held.get((s, False), 0) for s in range(shards)]

    def pick(values: list[int], at: str) -> F.Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col(at))

    place = F.col("rank") + F.when(F.col("linked"), 0).otherwise(pick(linked, "shard"))
    ranked = ranked.withColumn("stays", place < pick(goal, "shard")).drop("rank")
    surplus = ranked.filter("NOT stays").withColumn("all", F.lit(0))
    surplus = with_rank(surplus, ["all"], total).drop("all")
    to, first = F.lit(None), 0
    for s in range(shards):
        lack = max(0, goal[s] - linked[s] - loose[s])
        to = F.coalesce(to, F.when(F.col("rank").between(first, first + lack - 1), F.lit(s)))
        first += lack
    moved = surplus.withColumn("shard", to.cast("int")).drop("rank")
    return ranked.filter("stays").unionByName(moved).drop("stays")


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put documents into ``shards`` of equal row counts, equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), one row per input
    row. Row counts differ by one at most. A group of copies larger than a shard
    fills one and goes on in another.

    A null text counts as empty. Repeated rows are linked like any equal texts. An
    empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("link"),
    )
    rows = cut_lineage(rows, "documents")
    total = rows.count()
    start = F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")

    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("link")
    linked = cut_lineage(rows.join(groups, "link", "left_semi"), "linked")
    placed = linked.groupBy("link", start.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    room = [total // shards + (s < total % shards) for s in range(shards)]
    placed, giants = _place_giants(cut_lineage(placed, "placed"), room)
    placed = _fit(_propagate(placed, room), room, total)
    if giants is not None:
        placed = placed.unionByName(giants)

    # the members of a link fill its places in order
    so_far = Window.partitionBy("link").orderBy("shard")
    until = placed.withColumn("until", F.sum("n").over(so_far)).withColumn("from", F.col("until") - F.col("n"))
    ranked = with_rank(linked, ["link"], total).join(until.drop("n"), "link")
    together = ranked.filter((F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("until")))
    together = together.select(*rows.columns, "shard").withColumn("linked", F.lit(True))
    alone = rows.join(groups, "link", "left_anti").withColumns({"shard": start, "linked": F.lit(False)})

    even = _even_out(together.unionByName(alone), shards, total)
    return with_rank(even.drop("link", "linked"), ["shard"], total, "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, copies together."""
    return balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
