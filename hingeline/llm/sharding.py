"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents start in random shards and move toward their neighbours' shards as far as quotas
allow (Ugander and Backstrom, WSDM 2013). Documents that nothing ties to a shard then fill the
room that is left, which evens out the sizes. Only built-in functions run here, on narrow rows.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    crc32,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from hingeline.llm.frames import with_running_total, salted_join, materialize, uniform
from hingeline.llm.text import DOCUMENT_KEY, text_hash, text_or_empty, join_documents

# What a record takes beside its text: an id and a length.
RECORD_BYTES = 16
ITEM_COLUMNS = (*DOCUMENT_KEY, "size", "text_crc32", "linked")
ROUTE_KEY = ["shard", "target"]
SALT_BUCKET_ROWS = 100_000


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """A link (`doc_id`, `neighbour`) from each document to the first with the same text."""
    hashes = materialize(documents.select("doc_id", text_hash()))
    groups = hashes.groupBy("text_hash").agg(
        F.min("doc_id").alias("neighbour"), F.max("doc_id").alias("last")
    )
    copied = groups.where(col("neighbour") < col("last"))
    copies = salted_join(hashes, copied, ["text_hash"], "doc_id", "inner")
    return copies.select("doc_id", "neighbour")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    tolerance: float = 0.03,
    max_steps: int = 20,
) -> DataFrame:
    """Each document's `size` in bytes, `text_crc32`, `shard`, and `slot`, its place in the shard.

    `links` has `doc_id` and `neighbour`. Their direction and repeats do not matter, and links to
    unknown or null ids are ignored. No shard exceeds the mean size by more than `tolerance` of it
    or by one document, whichever is more; a linked group that is too large for that is split.
    Slots run from 0 without gaps, in a shuffled order. A repeated row gets a slot of its own.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = col("size")
    one_way = links.select("doc_id", "neighbour").where(
        col("doc_id") != col("neighbour")
    )
    edges = materialize(one_way.union(one_way.select("neighbour", "doc_id")).distinct())
    measured = documents.select(
        "doc_id",
        text_hash(),
        (octet_length(text_or_empty()).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    linked = edges.select("doc_id", lit(True).alias("linked")).distinct()
    items = materialize(
        measured.join(linked, "doc_id", "left").fillna({"linked": False})
    )
    even = math.ceil((items.select(F.sum(size)).first()[0] or 0) / n_shards)
    capacity = even * (1 + tolerance)
    shards = items.sparkSession.range(n_shards).select(
        col("id").cast("int").alias("shard")
    )

    # Bulky documents are placed early too, so that only small ones are left to even things out.
    early = col("linked") | (size > tolerance * even)
    start = _assign_by_capacity(items.where(early), shards.withColumn("room", lit(1)))
    placed = propagate_labels(materialize(start), edges, capacity, max_steps)

    # An overfull shard gives up unlinked documents before linked ones, and small ones first.
    dispensable = when(col("linked"), 0).otherwise(64) - floor(log2(size))
    order = dispensable + uniform("trim", *DOCUMENT_KEY)
    ranked = materialize(
        with_running_total(placed, ["shard"], order, size, DOCUMENT_KEY)
    )
    fits = (col("before") == 0) | (col("before") + size <= capacity)
    settled = ranked.where(fits).select(*ITEM_COLUMNS, "shard")
    loose = items.where(~early).unionByName(ranked.where(~fits).select(*ITEM_COLUMNS))
    contents = shards.unionByName(settled, allowMissingColumns=True).groupBy("shard")
    rooms = contents.agg((even - zeroifnull(F.sum(size))).alias("room"))
    final = materialize(settled.unionByName(_assign_by_capacity(loose, rooms)))

    slots = with_running_total(
        final, ["shard"], uniform("slot", *DOCUMENT_KEY), lit(1), DOCUMENT_KEY
    )
    return slots.select(
        *DOCUMENT_KEY, "size", "text_crc32", "shard", col("before").alias("slot")
    )


def write_shards(documents: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write `slot` and the struct `document` as Parquet to `shard=<n>` inside a new folder.

    Every row is written once: rows equal in id and text share out their slots in any order, and
    each keeps its own other columns. A large shard is written by several tasks; its files follow
    each other in slot order.
    """

    def in_turn(rows: DataFrame, *unique: str) -> DataFrame:
        ranked = with_running_total(
            rows, DOCUMENT_KEY, uniform("turn", *unique), lit(1), unique
        )
        return ranked.withColumn("turn", struct(*DOCUMENT_KEY, "before"))

    variant = xxhash64(to_json(col("document").dropFields("text")))
    whole = documents.select("doc_id", text_hash(), struct("*").alias("document"))
    whole = whole.withColumn("variant", variant)
    key = [*DOCUMENT_KEY, "variant"]
    # Both sides are stored first, so that a retried task cannot number them differently.
    listed = materialize(whole.select(*key, monotonically_increasing_id().alias("row")))
    slots = materialize(assignment.select(*DOCUMENT_KEY, "shard", "slot"))
    turns = in_turn(slots, "shard", "slot").select("turn", "shard", "slot")
    places = materialize(
        in_turn(listed, "row").join(turns, "turn").select(*key, "shard", "slot")
    )
    rows = salted_join(places, whole.dropDuplicates(key), key, "slot", "inner").drop(
        *key
    )
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def propagate_labels(
    placed: DataFrame, edges: DataFrame, capacity: float, max_steps: int
) -> DataFrame:
    """Move documents to the shard with most of their neighbours, until none can or wants to.

    Two neighbours that moved at once would only trade places. So documents take turns: those
    whose neighbours mostly have smaller ids move in even steps, and the others in odd ones.
    """
    wishes, n_idle = None, 0
    for step in range(max_steps):
        if not n_idle:
            wishes = materialize(_propose_moves(placed, edges))
        asking = (col("gain") > 0) & (col("turn") == step % 2)
        n_idle += 1
        if not wishes.where(asking).isEmpty():
            decided = materialize(
                _apply_moves_within_quota(wishes.where(asking), placed, capacity)
            )
            if not decided.where(col("shard") == col("target")).isEmpty():
                placed = (
                    wishes.where(~asking)
                    .unionByName(decided)
                    .select(*ITEM_COLUMNS, "shard")
                )
                n_idle = 0
        if n_idle == 2:
            break
    return placed


def _propose_moves(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each document's best `target`, the `gain` in uncut links there, and its `turn`."""
    homes = placed.select(col("doc_id").alias("neighbour"), "shard")
    lean = when(col("neighbour") < col("doc_id"), -1).otherwise(1)
    # Adaptive execution splits a hub's edges, and its votes are counted before they meet.
    by_shard = (
        edges.join(homes, "neighbour")
        .groupBy("doc_id", "shard")
        .agg(count("*").alias("n"), F.sum(lean).alias("lean"))
    )
    votes = by_shard.groupBy("doc_id").agg(
        map_from_entries(collect_list(struct("shard", "n"))).alias("votes"),
        max_by("shard", struct("n", xxhash64("doc_id", "shard"))).alias("target"),
        (F.sum("lean") >= 0).cast("int").alias("turn"),
    )
    there, here = (
        zeroifnull(try_element_at("votes", name)) for name in ("target", "shard")
    )
    return (
        placed.join(votes, "doc_id", "left")
        .withColumn("gain", there - here)
        .drop("votes")
    )


def _apply_moves_within_quota(
    movers: DataFrame, placed: DataFrame, capacity: float
) -> DataFrame:
    """Give the movers with the most gain per byte their target, as far as each quota reaches.

    A long queue is dealt into lanes that are sorted apart, each with its share of the quota.
    """
    size = col("size")
    queued = movers.join(_compute_move_quotas(movers, placed, capacity), ROUTE_KEY)
    lane = Window.partitionBy(*ROUTE_KEY, pmod(xxhash64(*DOCUMENT_KEY), "n_lanes"))
    by_merit = lane.orderBy(desc(col("gain") / size), uniform("admit", *DOCUMENT_KEY))
    so_far = F.sum(size).over(by_merit.rowsBetween(Window.unboundedPreceding, 0))
    admitted = so_far <= col("granted") * F.sum(size).over(lane)
    shard = when(admitted, col("target")).otherwise(col("shard"))
    return queued.withColumn("shard", shard).select(movers.columns)


def _compute_move_quotas(
    movers: DataFrame, placed: DataFrame, capacity: float
) -> DataFrame:
    """For each route, the share of the bytes asking for it that is `granted`, and `n_lanes`.

    Two shards may exchange as many bytes as want to go both ways. Beyond that, a target's free
    room is shared among the shards that ask for more.
    """
    ledger = [
        movers.select("shard", "target", "size").toDF(*ROUTE_KEY, "asked"),
        movers.select("target", "shard", "size").toDF(*ROUTE_KEY, "returning"),
        placed.select("shard", "size").toDF("target", "held"),
    ]
    entries = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ledger)
    routes = entries.groupBy(ROUTE_KEY).agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("asked", "returning", "held")
        ),
        ceil(count("asked") / SALT_BUCKET_ROWS).alias("n_lanes"),
    )
    into_target = Window.partitionBy("target")
    room = greatest(capacity - F.sum("held").over(into_target), lit(0))
    exchanged = least("asked", "returning")
    further = col("asked") - exchanged
    share = zeroifnull(try_divide(further, F.sum(further).over(into_target)))
    granted = try_divide(exchanged + share * room, "asked")
    return routes.select(*ROUTE_KEY, granted.alias("granted"), "n_lanes")


def _assign_by_capacity(items: DataFrame, rooms: DataFrame) -> DataFrame:
    """Lay the items end to end in random order, and cut that line in proportion to the rooms."""
    by_shard = Window.orderBy("shard")
    all_shards = by_shard.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reached = F.sum("room").over(by_shard)
    all_room = F.sum("room").over(all_shards)
    stretches = rooms.where(col("room") > 0).select(
        "shard",
        ((reached - col("room")) / all_room).alias("start"),
        (reached / all_room).alias("end"),
    )
    # Ticks make the range lookup an equi-join; there is a row per tick and one more per shard.
    first, last, own = (floor(col(name) * 4096) for name in ("start", "end", "middle"))
    ticks = broadcast(stretches.withColumn("tick", explode(sequence(first, last))))
    line = with_running_total(
        items, [], uniform("pour", *DOCUMENT_KEY), col("size"), DOCUMENT_KEY
    )
    middles = line.withColumn(
        "middle", (col("before") + col("size") / 2) / col("total")
    )
    inside = (col("start") <= col("middle")) & (col("middle") < col("end"))
    return (
        middles.withColumn("tick", own)
        .join(ticks, "tick")
        .where(inside)
        .select(*ITEM_COLUMNS, "shard")
    )
