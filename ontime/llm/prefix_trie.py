"""The tree of all beginnings that conversations share.

Every turn gets a fixed-width id, a hash of its role and text, and a
conversation is the string of its turns' ids. Sorted by these strings, the
conversations lie in the order of the tree. Each task takes a run of them,
block by block, into an adaptive radix tree: inner nodes grow through layouts
of 4, 16, 48 and 256 children, and bytes without a fork are compressed into one
path. Only where a path passes the end of a turn is there a node of the result.

A node whose conversations lie in more than one block is counted in parts that
add up, so conversations with a common beginning needn't be in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.durable import broadcast_if_small, saved, written

ID_BYTES = 16
_FIELDS = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary())]
    + [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")]
    + [("weighted", pa.int64()), ("chars", pa.int64()), ("ends", pa.string())]
)
_NODE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, weighted long, chars long, ends string"
)


class Node:
    """A node of the radix tree: the bytes down to its fork, the row that ends there, and its children by next byte."""

    __slots__ = ("path", "row", "index", "slots")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row = path, row
        self.index: bytearray | None = bytearray()  # up to 16 children: their bytes, in the order of the slots
        self.slots: list = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.slots[byte]
        at = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        return self.slots[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        if self.index is None:
            self.slots[byte] = child
        elif len(self.index) < 16:
            self.index.append(byte)
            self.slots.append(child)
        else:
            if len(self.index) == 16:
                places = bytearray(256)  # up to 48 children: the slot of each byte, counted from 1
                for at, b in enumerate(self.index):
                    places[b] = at + 1
                self.index = places
            if len(self.slots) < 48:
                self.slots.append(child)
                self.index[byte] = len(self.slots)
            else:
                self.slots = [self.slots[at - 1] if at else None for at in self.index]
                self.slots[byte], self.index = child, None

    def split(self, at: int) -> None:
        """Put a fork after the first ``at`` bytes of the path."""
        lower = Node(self.path[at + 1 :], self.row)
        lower.index, lower.slots = self.index, self.slots
        byte, self.path, self.row = self.path[at], self.path[:at], None
        self.index, self.slots = bytearray(), []
        self.add(byte, lower)


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common beginning, in a logarithmic number of comparisons."""
    return bisect_left(range(1, min(len(a), len(b)) + 1), True, key=lambda n: a[:n] != b[:n])


def insert(root: Node, key: bytes, row: int) -> None:
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.split(shared_bytes(node.path, key[at : at + len(node.path)]))
        at += len(node.path)
        if at == len(key):
            node.row = row
            return
        child = node.child(key[at])
        if child is None:
            node.add(key[at], Node(key[at + 1 :], row))
            return
        node, at = child, at + 1


def identified_turns(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every turn as ``conv_id``, ``turn``, ``turn_id`` (32 hexadecimal digits) and ``chars`` of its text.

    A NULL role or text counts as empty. Turns of no conversation, with a NULL id, are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.substring(F.sha2(content, 256), 1, 2 * ID_BYTES).alias("turn_id"),
        F.length(text).alias("chars"),
    )


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None, block_bytes: int = 4 << 20) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` comes from :func:`identified_turns`. A conversation's turns are
    ordered by ``turn``, NULL first, and equal ones by their content;
    repeated turns all count. ``members`` lists the ids of all conversations
    (``conv_id``) if some have no turns. Without any conversation the result is empty.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (characters not stored twice) of the subtree, and
    ``ends_sha256``, a fingerprint of the ids of the conversations that end here.
    A task holds the ids of one conversation, 20 bytes a turn, and one block's tree.
    """
    shards = _sorted_conversations(turns, members)
    rows = written(shards.mapInArrow(_block_trees(_shared_with_next(shards), block_bytes), _NODE), "trie")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "weighted", "chars")]
    parts = rows.where("node is not null").groupBy("node")
    crossing = saved(
        parts.agg(
            F.first("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            *sums,
            F.max("ends").alias("ends"),
        )
    )
    below = rows.where("node is null and parent is not null").drop("parent_conv_id").unionByName(
        crossing.where("parent is not null")
    )
    parents = broadcast_if_small(crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    whole = (
        rows.where("node is null and parent is null")
        .unionByName(below.join(parents, "parent"))
        .unionByName(crossing.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    )
    return whole.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        (F.col("weighted") - F.col("chars")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def _sorted_conversations(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Each different conversation once, sorted over all partitions, which ``shard`` numbers."""
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "turn_id", "chars"))).alias("turns"))
    if members is not None:
        ordered = members.select("conv_id").where("conv_id is not null").distinct().join(ordered, "conv_id", "left")
    keys = ordered.select(
        "conv_id",
        F.coalesce(F.unhex(F.array_join("turns.turn_id", "")), F.lit(b"")).alias("key"),
        F.coalesce("turns.chars", F.array().cast("array<int>")).alias("chars"),
    )
    keys = written(keys.withColumn("end", F.unhex(F.sha2("key", 256))), "conversations")
    # A fingerprint covers its ids in order, so one task reads them, but as a stream of narrow rows.
    ends = keys.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    different = keys.groupBy("end").agg(
        F.first("key").alias("key"), F.first("chars").alias("chars"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    whole = different.join(ends.mapInArrow(_fingerprints, "end binary, ends string"), "end").drop("end")
    return saved(whole.repartitionByRange("key").sortWithinPartitions("key").withColumn("shard", F.spark_partition_id()))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of rows with one ``end``."""
    current, digest = None, None
    for batch in batches:
        runs = batch.column("end").to_pandas()
        starts = [*runs.index[runs != runs.shift()], len(runs)]
        done = []
        for at, stop in zip(starts, starts[1:]):
            ids = ",".join(map(str, batch.column("conv_id")[at:stop].to_pylist())).encode()
            if runs[at] == current:
                digest.update(b"," + ids)
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = runs[at], hashlib.sha256(ids)
        yield _fingerprint_batch(done)
    if digest:
        yield _fingerprint_batch([(current, digest.hexdigest())])


def _fingerprint_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([end for end, _ in rows], pa.binary()), pa.array([digest for _, digest in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["end", "ends"])


def _shared_with_next(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """By shard: the turns that its first conversation shares with the one before it, and its last with the next; or -1."""

    @F.pandas_udf("long")
    def shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if y is None else shared_bytes(x, y) // ID_BYTES for x, y in zip(a, b)])

    ends = shards.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    following = ends.select("shard", "last", F.lead("first").over(Window.orderBy("shard")).alias("next"))
    after = sorted(map(tuple, following.select("shard", shared_turns("last", "next")).collect()))
    before = [-1] + [shared for _, shared in after]
    return {shard: (earlier, shared) for (shard, shared), earlier in zip(after, before)}


def _block_trees(edges: dict[int, tuple[int, int]], block_bytes: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, before, after = [], 0, -1, -1
        for batch in batches:
            for row in batch.to_pylist():
                if not block:
                    before, after = edges[row["shard"]]
                elif size >= block_bytes:
                    shared = shared_bytes(block[-1]["key"], row["key"]) // ID_BYTES
                    yield from block_nodes(block, before, shared)
                    block, size, before = [], 0, shared
                block.append(row)
                size += len(row["key"]) + 4 * ID_BYTES
        if block:
            yield from block_nodes(block, before, after)

    return build


def _prefix_ids(key: bytes, depth: int) -> list[bytes]:
    """A name for each of the key's beginnings of 0 to ``depth`` turns."""
    digest = hashlib.sha256()
    out = [digest.digest()] if depth >= 0 else []
    for at in range(0, depth * ID_BYTES, ID_BYTES):
        digest.update(key[at : at + ID_BYTES])
        out.append(digest.copy().digest())
    return out


def block_nodes(block: list[dict], before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a run of sorted conversations.

    ``before`` and ``after`` tell how many turns the first shares with the
    conversation before the run, and the last with the one after it (-1: there
    is none). Nodes on those turns are named, as other blocks hold parts of
    them; what two blocks share counts as a child, leaf or text only in the first.
    """
    root, final = Node(b""), len(block) - 1
    for row, conversation in enumerate(block):
        insert(root, conversation["key"], row)
    first_ids, last_ids = _prefix_ids(block[0]["key"], before), _prefix_ids(block[-1]["key"], after)
    out: list[list] = []
    owned: list[int] = []
    stack, results = [(root, 0, False)], []
    while stack:
        node, start, visited = stack.pop()
        end = start + len(node.path)
        children = [c for c in node.slots if c is not None]
        if not visited:
            stack.append((node, start, True))
            stack += [(child, end + 1, False) for child in children]
            continue
        # What lies below: top nodes, conversations, smallest id, leaves, weighted characters, characters, first and last row.
        below = results[len(results) - len(children) :]
        del results[len(results) - len(children) :]
        tops = [top for part in below for top in part[0]]
        n, leaves, weighted, chars = (sum(part[k] for part in below) for k in (1, 3, 4, 5))
        firsts, lows, highs = ([part[k] for part in below] for k in (2, 6, 7))
        if node.row is not None:
            n += block[node.row]["n_convs"]
            firsts.append(block[node.row]["conv_id"])
            lows.append(node.row)
            highs.append(node.row)
        first, low, high = min(firsts), min(lows), max(highs)
        # The root stands for the empty beginning; other nodes reach from the byte after their parent's fork.
        shallowest = 0 if node is root else -(-start // ID_BYTES)
        for depth in range(end // ID_BYTES, shallowest - 1, -1):
            repeated, continued = low == 0 and depth <= before, high == final and depth <= after
            length = block[low]["chars"][depth - 1] if depth else 0
            weighted += n * length
            chars += 0 if repeated else length
            leaves += not tops and not continued
            name = first_ids[depth] if repeated else last_ids[depth] if continued else None
            ended = block[node.row]["ends"] if node.row is not None and depth * ID_BYTES == end else None
            for top in tops:
                out[top][1 if name else 4] = name or first
            out.append([name, None, first, depth, None, n, sum(owned[t] for t in tops), leaves, weighted, chars, ended])
            owned.append(0 if repeated else 1)
            tops = [len(out) - 1]
        results.append((tops, n, first, leaves, weighted, chars, low, high))
    for at in range(0, len(out), 20_000):
        columns = zip(*out[at : at + 20_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS)], schema=_FIELDS)
