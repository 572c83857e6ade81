"""Balanced shards that keep linked documents together, by label propagation.

Documents with equal texts are linked.  All documents start in shards dealt by
hash.  In every round, the documents of a group move towards the shards where
most of their neighbours are, and each shard admits only as many as its quota
has room for.  Members of a group are interchangeable, so a round works on one
row per group and shard, not on documents, and a group of any size costs no more
than one row for each shard.  Unlinked documents fill the seats that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.common import documents, stored

SHARDS = 24
#: Rounds after which propagation ends even if documents still move.
MAX_ROUNDS = 20
#: Room above an even share, needed to move at all where nearly every document is linked.
SLACK = 1.05
#: Rows of one key are numbered in parts of at most about this many.
PART_ROWS = 1_000_000


def _numbers(values: list[int], index: Column | str) -> Column:
    """The entry of a short list at ``index``, counted from 0."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col(index) if isinstance(index, str) else index)


def _numbered(
    rows: DataFrame, key: list[str], order: list[str], name: str, parts: int, known: DataFrame | None = None
) -> DataFrame:
    """Number the rows of each ``key`` from 0 without bringing one key's rows into one task.

    Rows are dealt into parts by hash; a part's numbers follow on those of the
    parts before it.  What is ``known`` about keys, one row each, is added.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    ahead = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*key, "_part").agg(F.count("*").alias("_rows"))
    starts = counts.select(*key, "_part", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_start"))
    if known is not None:
        starts = starts.join(known, key, "left")
    within = Window.partitionBy(*key, "_part").orderBy(*order)
    return (
        dealt.join(starts, [*key, "_part"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_part", "_start")
    )


def _moves(places: DataFrame, loads: list[int], limit: int) -> DataFrame:
    """``places`` (group, shard, n) with the shard ``to`` and the number ``moved`` of documents that go there.

    A group's homes are the fewest shards that could hold it, those with most
    of its documents first.  Documents elsewhere want to join a home with room.  Quotas
    are given out in a fixed order, to moves into large gatherings first.
    """
    room = [max(0, limit - load) for load in loads]
    whole = Window.partitionBy("group")
    fit = F.least(F.sum("n").over(whole), F.col("n") + _numbers(room, "shard"))
    best = whole.orderBy(F.col("fit").desc(), F.col("n").desc(), F.xxhash64("group", "shard"))
    ranked = (
        places.withColumn("fit", fit)
        .withColumn("size", F.sum("n").over(whole))
        .withColumn("rank", F.row_number().over(best))
        .withColumn("before", F.coalesce(F.sum("fit").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("home", F.col("before") < F.col("size"))
        .withColumn("open", F.collect_list(F.when(F.col("home") & (_numbers(room, "shard") > 0), F.struct("shard", "n"))).over(whole))
        .withColumn("target", F.get("open", F.pmod(F.col("rank"), F.greatest(F.size("open"), F.lit(1)))))
    )
    wanted = ranked.select(
        "group", "shard", "n",
        F.when(~F.col("home"), F.col("target.shard")).alias("to"),
        F.least(F.floor(F.log2("target.n")), F.lit(15)).alias("pull"),
        F.pmod(F.xxhash64("group"), F.lit(64)).alias("turn"),
    )
    # At most 16 * 64 rows for each shard.
    asked = wanted.where("to is not null").groupBy("to", "pull", "turn").agg(F.sum("n").alias("asked"))
    queue = Window.partitionBy("to").orderBy(F.col("pull").desc(), "turn").rowsBetween(Window.unboundedPreceding, -1)
    granted = asked.select(
        "to", "pull", "turn",
        ((_numbers(room, "to") - F.coalesce(F.sum("asked").over(queue), F.lit(0))) / F.col("asked")).alias("share"),
    )
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0))))
    return wanted.join(F.broadcast(granted), ["to", "pull", "turn"], "left").select(
        "group", "shard", "n", "to", F.floor(F.col("n") * share).alias("moved")
    )


def propagated(places: DataFrame, shards: int, quota: int, rounds: int = MAX_ROUNDS) -> DataFrame:
    """Move linked documents between shards until hardly any still moves.

    ``places`` counts each group's documents (``n``) by ``shard``; so does the result.
    """
    for _ in range(rounds):
        # One number for each shard reaches the driver.
        found = {row["shard"]: row["load"] for row in places.groupBy("shard").agg(F.sum("n").alias("load")).collect()}
        loads = [found.get(shard, 0) for shard in range(shards)]
        limit = max(quota, int(SLACK * sum(loads) / shards) + 1)
        moves = stored(_moves(places, loads, limit), "shard-moves")
        moved = moves.agg(F.sum("moved")).first()[0] or 0
        if moved == 0:
            break
        stay = moves.select("group", "shard", (F.col("n") - F.col("moved")).alias("n"))
        go = moves.where("moved > 0").select("group", F.col("to").alias("shard"), F.col("moved").alias("n"))
        places = stay.union(go).where("n > 0").groupBy("group", "shard").agg(F.sum("n").alias("n"))
        if moved * 1000 < sum(loads):
            break
    return places


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards differ by at most one document, and ``slot`` counts a shard's
    documents from 0.  ``size`` is the text's length in UTF-8 plus 8 bytes for
    the id.  A null text counts as empty, and empty texts are linked like any
    other equal ones.  Repeated rows and null ids each take a seat of their own.
    An empty table gives no rows.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("group"),
        ),
        "sized-documents",
    )
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    parts = max(200, total // PART_ROWS)

    first = F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int").alias("shard")
    places = rows.groupBy("group", first).agg(F.count("*").alias("n"))
    linked = places.withColumn("size", F.sum("n").over(Window.partitionBy("group"))).where("size > 1").drop("size")
    settled = propagated(stored(linked, "shard-places"), shards, quotas[0])

    # A group's documents, numbered, go to its shards in turn; its last number in each shard is kept in ``ends``.
    seats = settled.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("seats"))
    ends = F.transform("seats", lambda seat, i: F.aggregate(F.slice("seats", 1, i + 1), F.lit(0).cast("long"), lambda n, s: n + s["n"]))
    order = ["doc_id", "text_crc32", "size"]
    members = _numbered(rows, ["group"], order, "member", parts, seats.select("group", "seats", ends.alias("ends")))
    seat = F.size(F.filter("ends", lambda end: end <= F.col("member")))
    assigned = members.select("doc_id", "size", "text_crc32", F.get("seats", seat)["shard"].alias("shard"))
    assigned = stored(assigned, "shard-members")

    taken = _numbered(assigned.where("shard is not null"), ["shard"], order, "slot", parts).withColumn("quota", _numbers(quotas, "shard"))
    taken = stored(taken, "shard-slots")
    found = {row["shard"]: row["n"] for row in taken.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    filled = [min(quota, found.get(shard, 0)) for shard, quota in enumerate(quotas)]
    left = [sum(quotas[: shard + 1]) - sum(filled[: shard + 1]) for shard in range(shards)]

    columns = ["doc_id", "size", "text_crc32"]
    unseated = assigned.where("shard is null").select(*columns).union(taken.where("slot >= quota").select(*columns))
    queued = _numbered(unseated.withColumn("all", F.lit(0)), ["all"], order, "seat", parts)
    shard = F.size(F.filter(F.array(*[F.lit(n).cast("long") for n in left]), lambda n: n <= F.col("seat")))
    queued = queued.withColumn("shard", shard)
    slot = F.col("seat") - _numbers([0, *left], "shard") + _numbers(filled, "shard")
    seated = taken.where("slot < quota").select(*columns, "shard", "slot")
    return seated.union(queued.select(*columns, "shard", slot.alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards with equal numbers of documents, equal texts together where they fit."""
    shards = balanced_shards(documents(spark, root))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
