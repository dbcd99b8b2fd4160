"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts form a unit.  Each round counts, by joins and
aggregates in Spark, how many neighbours a unit has in each shard.  Units then
move to the shard with most of them, as far as its quota has room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscout.llm.text import checkpointed

#: Parts that numbering splits each key into, so no task sorts all rows of one.
SLICES = 1024
#: Rounds in a row that keep no more links together before propagation ends.
PATIENCE = 3


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Adds gapless numbers from 0 within ``keys``, in an order that hashes of ``order`` give."""
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)))
    sizes = sliced.groupBy(*keys, "slice").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each slice of each key; both are few.
    starts = sizes.select(*keys, "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(*keys, "slice").orderBy(*order))
    return (
        sliced.withColumn(name, place)
        .join(F.broadcast(starts), [*keys, "slice"])
        .withColumn(name, F.col(name) - 1 + F.col("first"))
        .drop("slice", "first")
    )


def fill_room(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Orders (key, first and end number, shard) that deal the documents of each key to few shards."""
    room, orders = list(room), []
    for key, size in sizes.items():
        done = 0
        while done < size:
            shard = max(range(len(room)), key=room.__getitem__)
            n = min(size - done, room[shard])
            orders.append((key, done, done + n, shard))
            room[shard] -= n
            done += n
    return orders


def _within_room(wishes: DataFrame, room: Column) -> DataFrame:
    """The wishes that their shard ``to`` has room for: units without home first, then larger ones.

    Running totals are taken within slices of each shard's units and of units
    of similar size; the totals of whole slices are few.
    """
    keys = ["to", "scale", "slice"]
    scale = F.when(F.col("home") < 0, -64).otherwise(0) - F.floor(F.log2("members"))
    sliced = wishes.withColumns({"scale": scale, "slice": F.pmod(F.xxhash64("link"), F.lit(SLICES))})
    before = Window.partitionBy("to").orderBy("scale", "slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys).agg(F.sum("members").alias("total"))
    starts = totals.select(*keys, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(*keys).orderBy("link").rowsBetween(Window.unboundedPreceding, 0)
    running = sliced.withColumn("running", F.sum("members").over(within)).join(F.broadcast(starts), keys)
    return running.where(F.col("first") + F.col("running") <= F.get(room, F.col("to"))).select("link", "to")


def _exchanged(wishes: DataFrame) -> DataFrame:
    """Single documents that change places: as many from one shard to another as the other way."""
    single = wishes.where("members = 1 and home >= 0")
    flows = single.groupBy("home", "to").agg(F.count(F.lit(1)).alias("n"))
    back = flows.select(F.col("home").alias("to"), F.col("to").alias("home"), F.col("n").alias("back"))
    ranked = numbered(single, ["home", "to"], ["link"], "rank")
    return ranked.join(F.broadcast(back), ["home", "to"]).join(F.broadcast(flows), ["home", "to"]).where(
        F.col("rank") < F.least("n", "back")
    ).select("link", "to")


def propagate(units: DataFrame, parts: DataFrame, edges: DataFrame | None, quotas: list[int]) -> DataFrame:
    """``link``, ``members`` and ``home`` of each unit; ``home`` is -1 where no shard has room for all of it.

    ``parts`` has the number ``n`` of each unit's documents that start in each
    ``shard``, ``edges`` the number ``n`` of links from a unit ``link`` to
    another unit ``other``.  A unit without home goes where most of its
    documents and neighbours are, among the shards with room for it.  A unit
    with a home leaves it for a shard with more neighbours; a random half may
    do so in each round, lest neighbours swap places.  Ends when every unit that
    fits has a home and :data:`PATIENCE` rounds have kept no more links together.
    """
    state = checkpointed(units.withColumn("home", F.lit(-1)))
    best, most, idle, turn = state, -1, 0, 0
    while True:
        by_home = state.groupBy("home").agg(F.sum("members"), F.min("members")).collect()
        taken, least = ({row[0]: row[at] for row in by_home} for at in (1, 2))
        room = [quota - taken.get(shard, 0) for shard, quota in enumerate(quotas)]
        placing = least.get(-1, max(room) + 1) <= max(room)
        if edges is None and not placing:
            return state
        rooms = F.array(*(F.lit(r).cast("bigint") for r in room))

        votes = parts.join(state.where("home < 0"), "link")
        if edges is not None:
            there = state.where("home >= 0").select(F.col("link").alias("other"), F.col("home").alias("shard"))
            near = checkpointed(edges.join(there, "other").groupBy("link", "shard").agg(F.sum("n").alias("n")))
            kept = near.join(state, "link").where("shard = home").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            if kept > most or placing:
                best, most, idle = state, -1 if placing else kept, 0
            else:
                idle += 1
            if idle == PATIENCE:
                return best
            chosen = (F.col("home") < 0) | (F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(2)) == 0)
            votes = votes.unionByName(near.join(state.where(chosen), "link").select(votes.columns))
        counted = votes.groupBy("link", "members", "home", "shard").agg(F.sum("n").alias("n"))
        # Whoever lives in a full shard may still change places with someone there.
        fits = (F.get(rooms, F.col("shard")) >= F.col("members")) | ((F.col("home") >= 0) & (F.col("members") == 1))
        open_to = F.when(fits | (F.col("shard") == F.col("home")), F.col("shard"))
        rank = F.when(open_to.isNotNull(), F.struct("n", F.col("shard") == F.col("home"), F.xxhash64("link", "shard")))
        wishes = counted.groupBy("link", "members", "home").agg(F.max_by(open_to, rank).alias("to"))
        # Without a favourite that has room, a unit takes the emptiest shard.
        emptiest = max(range(len(room)), key=room.__getitem__)
        to = F.coalesce("to", F.when(F.col("home") < 0, emptiest))
        possible = (F.col("to") != F.col("home")) & ((F.col("home") >= 0) | (F.col("members") <= max(room)))
        wishes = checkpointed(wishes.withColumn("to", to).where(possible))
        moves = _within_room(wishes, rooms)
        if edges is not None:
            swaps = checkpointed(_exchanged(wishes))
            moves = swaps.unionByName(_within_room(wishes.join(swaps, "link", "left_anti"), rooms))
        state = checkpointed(
            state.join(moves, "link", "left").select("link", "members", F.coalesce("to", "home").alias("home"))
        )
        turn += 1


def _edges(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Links between documents as numbers of links between their units, in both directions."""
    unit = rows.select("doc_id", "link").distinct()
    a, b = links.columns[:2]
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    known = ends.join(unit.select(F.col("doc_id").alias("a"), "link"), "a").join(
        unit.select(F.col("doc_id").alias("b"), F.col("link").alias("other")), "b"
    ).where("link != other")
    both = known.select("link", "other").unionByName(known.select(F.col("other").alias("link"), F.col("link").alias("other")))
    return checkpointed(both.groupBy("link", "other").agg(F.count(F.lit(1)).alias("n")))


def balanced_shards(
    docs: DataFrame,
    shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    links: DataFrame | None = None,
) -> DataFrame:
    """Places documents so that shards differ by one document at most and few links are cut.

    Documents with equal texts stay together.  ``links`` may name more pairs of
    documents that should share a shard, by their ids in its first two columns;
    see :func:`propagate` for how they find one.  Texts with more copies than a
    shard has documents come last and fill what is left, together with documents
    without links.  A text whose copies fit a shard is cut only if all shards
    have less room than it needs, which can't happen while documents without
    links and larger groups have as many rows as all shards times its size.

    Returns ``doc_id``, ``size`` (bytes of the text and one), ``text_crc32``,
    ``shard`` and ``slot``, gapless from 0 in each shard.  Null texts count as
    empty and equal to each other; rows that repeat an id are documents of
    their own, all of them linked where ``links`` names the id.  Links to
    unknown or null ids count for nothing.
    """
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = checkpointed(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(data) + 1).cast("bigint").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.unhex(F.md5(data)).alias("link"),
        )
    )
    order = ["link", "doc_id", "text_crc32", "size"]
    start = F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int")
    parts = checkpointed(rows.groupBy("link", start.alias("shard")).agg(F.count(F.lit(1)).alias("n")))
    units = parts.groupBy("link").agg(F.sum("n").alias("members"))
    edges = None if links is None else _edges(rows, links)
    linked = units.where("members > 1")
    if edges is not None:
        linked = linked.unionByName(units.where("members = 1").join(edges, "link", "left_semi"))
    total = rows.count()
    quotas = [len(range(shard, total, shards)) for shard in range(shards)]
    state = propagate(linked, parts, edges, quotas)

    # Fewer than there are shards: together they would fill more room than is left.
    cut = state.where("home < 0").select("link", "members").collect()
    spark = docs.sparkSession
    last = spark.createDataFrame([(r["link"], -2 - n) for n, r in enumerate(cut)], "link binary, home int")
    homes = checkpointed(state.where("home >= 0").select("link", "home").unionByName(last))
    # Kept apart so that the join reads plain shuffles, whose hot groups Spark splits.
    settled = checkpointed(rows.join(homes, "link", "left").withColumn("home", F.coalesce("home", F.lit(-1))))
    placed = {r["home"]: r["n"] for r in state.where("home >= 0").groupBy("home").agg(F.sum("members").alias("n")).collect()}
    room = [quota - placed.get(shard, 0) for shard, quota in enumerate(quotas)]
    sizes = {-2 - n: r["members"] for n, r in enumerate(cut)}
    orders = fill_room(sizes | {-1: sum(room) - sum(sizes.values())}, room)
    plan = spark.createDataFrame(orders, "home int, low bigint, high bigint, shard int")
    loose = numbered(settled.where("home < 0"), ["home"], order, "rank").join(F.broadcast(plan), "home")
    columns = [*order, "shard"]
    state = settled.where("home >= 0").withColumnRenamed("home", "shard").select(columns).unionByName(
        loose.where("rank >= low and rank < high").select(columns)
    )
    slots = numbered(checkpointed(state), ["shard"], order, "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))
