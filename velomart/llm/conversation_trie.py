"""A prefix trie over conversations, built as a burst trie.

A node stands for one sequence of first turns; its members are the
conversations that start with it.  All conversations begin in one container
under the root.  A container with too many is burst by the next turn: its head
becomes a node of the upper trie, and each next turn heads a container of its
own.  Containers that are small enough are sorted, and one sweep over the
sorted conversations gives all their nodes.  The upper trie's nodes then add up
what lies below them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.common import prepare, stored

#: Conversations a container may hold, and the share of all of them it may hold in any case.
CONTAINER, SHARE = 256, 10_000
#: Bytes of a turn's digest, and of a head's.
DIGEST = 16
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, above binary"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256().hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 0, ``role`` and ``text``, in order of ``turn`` with nulls first.

    Turns with equal numbers are ordered by role and text.  A null role or text
    is empty.  Rows without ``conv_id`` are left out.
    """
    said = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return said.select("conv_id", (F.row_number().over(order) - 1).alias("position"), "role", "text")


def _digest(column) -> F.Column:
    return F.unhex(F.substring(F.sha2(column, 256), 1, 2 * DIGEST))


def _sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: the digests of its turns and the code points in their texts."""
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turn = F.when(F.col("position").isNotNull(), F.struct("position", _digest(said).alias("id"), F.char_length("text").alias("length")))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.length").alias("lengths"))


class _Node:
    __slots__ = ("children", "conv_id", "depth", "ends", "leaves", "length", "members", "saved")

    def __init__(self, depth: int, length: int):
        self.depth, self.length = depth, length
        self.conv_id, self.ends, self.members, self.leaves, self.saved = None, None, 0, 0, 0
        self.children = []

    def closed(self, rows: list[list]) -> tuple:
        """The node's row; its children, whose parent is known only now, go to ``rows``."""
        for child in self.children:
            child[2] = self.conv_id
            rows.append(child)
        saved = self.saved + (self.members - 1) * self.length
        ends = self.ends.hexdigest() if self.ends else NO_ENDS
        return [self.conv_id, self.depth, None, self.members, len(self.children), self.leaves or 1, saved, ends, None]

    def add(self, row: list) -> None:
        """Count a closed child."""
        self.children.append(row)
        self.conv_id = row[0] if self.conv_id is None else min(self.conv_id, row[0])
        self.members, self.leaves, self.saved = self.members + row[3], self.leaves + row[5], self.saved + row[6]

    def end(self, conv_id: int) -> None:
        """Count a conversation that ends here; they come in ascending order."""
        if self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
        else:
            self.ends.update(f",{conv_id}".encode())
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.members += 1


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose conversations come sorted; a container's top row keeps what is ``above``."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
         ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("above", pa.binary())]
    )
    rows, path, head, above, before = [], [], None, None, []

    def close(down_to: int) -> None:
        while len(path) > down_to:
            row = path.pop().closed(rows)
            if path:
                path[-1].add(row)
            else:
                row[-1] = above
                rows.append(row)

    def batch() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return made

    for part in batches:
        for found, top, over, conv_id, ids, lengths in zip(*[part.column(name).to_pylist() for name in part.schema.names]):
            if found != head:
                close(0)
                head, above, before = found, over, ids
                path.append(_Node(top, lengths[top - 1] if top else 0))
            shared = len(os.path.commonprefix([before, ids])) if ids != before else len(ids)
            close(shared - top + 1)
            for depth in range(top + len(path), len(ids) + 1):
                path.append(_Node(depth, lengths[depth - 1]))
            path[-1].end(conv_id)
            before = ids
            if len(rows) > 10_000:
                yield batch()
    close(0)
    if rows:
        yield batch()


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids as comma-joined pieces of up to 100,000, with each piece's first id."""
    for part in batches:
        heads, ids = part.column("head").to_pylist(), part.column("conv_id").to_pylist()
        starts = [i for i in range(len(ids)) if not i or heads[i] != heads[i - 1]]
        pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_pydict({"head": [heads[i] for i in starts], "first": [ids[i] for i in starts], "piece": pieces})


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each head's pieces, which come sorted."""
    head, digest = None, None
    for part in batches:
        for found, piece in zip(part.column("head").to_pylist(), part.column("piece").to_pylist()):
            if found == head:
                digest.update(f",{piece}".encode())
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"head": [head], "ends_sha256": [digest.hexdigest()]})
            head, digest = found, hashlib.sha256(piece.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"head": [head], "ends_sha256": [digest.hexdigest()]})


def _upper_nodes(burst: DataFrame, ended: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes of burst containers: their own figures plus those of everything below them."""
    pieces = ended.repartitionByRange("head", "conv_id").sortWithinPartitions("head", "conv_id")
    pieces = pieces.mapInArrow(_joined_ids, "head binary, first long, piece string")
    digests = pieces.repartition("head").sortWithinPartitions("head", "first").mapInArrow(_ends, "head binary, ends_sha256 string")
    parent = F.when(F.length("above") > 0, F.substring("above", -DIGEST, DIGEST))
    children = tops.select(parent.alias("head")).union(burst.select(parent.alias("head"))).groupBy("head").agg(F.count("*").alias("n_children"))
    nodes = burst.join(children, "head", "left").join(digests, "head", "left").fillna({"n_children": 0, "ends_sha256": NO_ENDS})
    saved = (F.col("n_convs") - 1) * F.col("length")
    own = nodes.select(
        F.concat("above", "head").alias("above"), F.when(F.col("n_children") == 0, 1).otherwise(0).alias("n_leaves"), saved.alias("saved_tokens")
    )
    places = F.sequence(F.lit(1), F.length("above"), F.lit(DIGEST))
    below = own.unionByName(tops.where("length(above) > 0").select("above", "n_leaves", "saved_tokens")).select(
        F.explode(F.transform(places, lambda at: F.substring("above", at, F.lit(DIGEST)))).alias("head"), "n_leaves", "saved_tokens"
    )
    sums = below.groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes.join(sums, "head")


def prefix_trie(turns: DataFrame, container: int = CONTAINER) -> DataFrame:
    """Every node of the trie over the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text`` (see
    :func:`numbered_turns`).  A row without ``position`` names a conversation
    and adds no turn.  A node is known by its smallest member ``conv_id`` and
    its ``depth``.  ``saved_tokens`` sums, over its subtree, the code points of
    each node's last text that all members but one could reuse.
    ``ends_sha256`` is the digest of the members that end there, ascending and
    comma-joined.  No conversations give no nodes.  A conversation's digests
    take 20 bytes a turn in one row; texts are not collected.  Only the digest
    of one node's ends is computed in one task, over text joined elsewhere.
    """
    prepare(turns.sparkSession)
    waiting = _sequences(turns).select(
        F.unhex(F.lit("00" * DIGEST)).alias("head"), F.lit(0).alias("top"), F.unhex(F.lit("")).alias("above"), "conv_id", "ids", "lengths"
    )
    waiting = stored(waiting, "turn-sequences")
    limit = max(container, waiting.count() // SHARE)
    small, burst, ended = [], [], []
    while True:
        sizes = waiting.groupBy("head").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("above").alias("above"), F.first("top").alias("depth"),
            F.first(F.when(F.col("top") > 0, F.get("lengths", F.col("top") - 1)).otherwise(0)).alias("length"),
        )
        # Each of these heads has more than one in SHARE of all conversations, so they are few.
        large = stored(sizes.where(F.col("n_convs") > limit), "burst-heads")
        heads = F.broadcast(large.select("head"))
        small.append(waiting.join(heads, "head", "left_anti"))
        if large.isEmpty():
            break
        burst.append(large)
        opened = waiting.join(heads, "head", "left_semi")
        ended.append(opened.where(F.size("ids") == F.col("top")).select("head", "conv_id"))
        below = opened.where(F.size("ids") > F.col("top")).select(
            _digest(F.concat("head", F.get("ids", "top"))).alias("head"), (F.col("top") + 1).alias("top"),
            F.concat("above", "head").alias("above"), "conv_id", "ids", "lengths",
        )
        waiting = stored(below, "containers")

    whole = small[0]
    for part in small[1:]:
        whole = whole.union(part)
    ordered = whole.select("head", "top", "above", "conv_id", "ids", "lengths").repartition("head").sortWithinPartitions("head", "ids", "conv_id")
    swept = stored(ordered.mapInArrow(_sweep, NODE), "swept-nodes")
    if not burst:
        return swept.select(*COLUMNS)
    inner, tops = swept.where("above is null"), swept.where("above is not null")
    upper, finished = burst[0], ended[0]
    for more, done in zip(burst[1:], ended[1:]):
        upper, finished = upper.union(more), finished.union(done)
    nodes = stored(_upper_nodes(upper, finished, tops), "upper-nodes")
    # As few as the burst heads.
    parents = F.broadcast(nodes.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    hung = tops.drop("parent_conv_id").unionByName(nodes.select(*[c for c in COLUMNS if c != "parent_conv_id"], "above"))
    hung = hung.withColumn("parent", F.substring("above", -DIGEST, DIGEST)).join(parents, "parent", "left")
    return inner.select(*COLUMNS).union(hung.select(*COLUMNS))
