"""Remove passages that an earlier document already has, by FM-indexes over shards of the corpus.

Every window of ``length`` words is named after the smallest hash among the
short word runs in it, so equal windows have equal names wherever they stand.
Consecutive windows of one name form a segment. Only segments whose name occurs
in several documents can repeat anything; they go to the shard of their name.
Each shard indexes its segments and streams them backward through the index,
which gives the longest match with an earlier document at every word.

A short phrase that very many documents hold names more words than a shard
should have. Its segments are cut into single windows, each named after its own
words, so that equal windows merge and nothing is left to index.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.bit_filter import with_possible
from ontime.llm.durable import saved, written
from ontime.llm.fm_index import SequenceIndex
from ontime.llm.words import mix, shingle_hashes, split_words, text_slices, word_hashes

RUN_WORDS = 8  # words in the short runs that name a window
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = "name long, content long, id long, start int, windows int"


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, shard_words: int = 300_000
) -> DataFrame:
    """Drop every word covered by ``length`` words that also stand in a document with a smaller id.

    Returns one row per document: ``id_col``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces. All documents are
    judged as they came in. Words are compared exactly; a NULL text has none.
    Ids must be unique 64-bit integers; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    segments, kinds = _segments_and_kinds(rows, length, shard_words)
    several = kinds.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    found = _matched(rows, saved(kinds.join(several.select("name"), "name")), length, shard_words)
    first = kinds.select("name", "content", "windows", F.col("id").alias("first_id"))
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to")))
    runs = F.when(F.col("id") > F.col("first_id"), whole).otherwise(F.col("runs"))
    same = ["name", "content", "windows"]
    cover = saved(
        segments.join(first, same)
        .join(found, same, "left")
        .select("id", "start", F.explode(runs).alias("run"))
        .groupBy("id")
        .agg(F.to_json(F.collect_list(F.struct(F.col("start") + F.col("run.from"), F.col("start") + F.col("run.to")))).alias("runs"))
    )
    # Texts that lose nothing are not shuffled.
    texts = with_possible(rows, cover, "id")
    touched = texts.where("possible").join(cover, "id", "left").select("id", "text", "runs")
    others = texts.where("NOT possible").select("id", "text", F.lit(None).cast("string").alias("runs"))
    return touched.unionByName(others).mapInArrow(_without(length), f"{id_col} long, n_words long, n_removed long, kept string")


def _segments_and_kinds(rows: DataFrame, length: int, shard_words: int) -> tuple[DataFrame, DataFrame]:
    """The segments whose name several documents have, and the first of those with the same words.

    Documents share at most ``shard_words`` words of one name.
    """

    def shared(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
        segments = written(segments, "segments")
        ids = segments.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high"))
        names = saved(ids.where("low < high").select("name"))
        held = saved(with_possible(segments, names, "name").where("possible").drop("possible").join(names, "name"))
        # Of segments with the same words, the first stands for all; later documents repeat the whole of it.
        kinds = held.groupBy("name", "content", "windows").agg(F.min(F.struct("id", "start")).alias("first"))
        return held, saved(kinds.select("name", "content", "windows", "first.id", "first.start"))

    segments, kinds = shared(rows.mapInArrow(_segments(length), _SEGMENT))
    words = F.sum(F.col("windows").cast("long") + length)
    sizes = kinds.groupBy("name").agg(words.alias("words"), F.min("id").alias("low"), F.max("id").alias("high"))
    large = saved(sizes.where((F.col("low") < F.col("high")) & (F.col("words") > shard_words)).select("name"))
    names = np.array([r["name"] for r in large.collect()], np.int64)
    if not len(names):
        return segments, kinds
    others = lambda df: df.join(F.broadcast(large), "name", "left_anti")
    single, single_kinds = shared(rows.mapInArrow(_segments(length, names), _SEGMENT))
    return others(segments).unionByName(single), others(kinds).unionByName(single_kinds)


def _matched(rows: DataFrame, kinds: DataFrame, length: int, shard_words: int) -> DataFrame:
    """For each kind of segment: the runs of its windows that a smaller document has."""
    words = kinds.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    shards = -(-words // shard_words) or 1
    wanted = kinds.groupBy("id").agg(F.to_json(F.collect_list(F.struct("name", "content", "start", "windows"))).alias("wanted"))
    wanted = saved(wanted)
    texts = with_possible(rows, wanted, "id").where("possible").join(wanted, "id").select("id", "text", "wanted")
    texts = texts.mapInArrow(_cut(length), f"{_SEGMENT}, words binary")
    matched = texts.groupBy(F.pmod(F.xxhash64("name"), F.lit(shards)).alias("shard")).applyInPandas(
        _searcher(length), "name long, content long, windows int, runs array<struct<from: int, to: int>>"
    )
    return saved(matched)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64, and of its inverse."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
        down = np.cumprod(np.append(np.uint64(1), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)))
    return up, down


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def _segments(length: int, single: np.ndarray | None = None):
    """Cut texts into segments; or, given names in ``single``, only the segments of these, into single windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, offsets = split_words(part.column("text"))
                if len(words) < length:
                    continue
                hashes = word_hashes(words)
                names = window_minima(mix(shingle_hashes(hashes, RUN_WORDS)), length - RUN_WORDS + 1)
                row = np.repeat(np.arange(part.num_rows), np.diff(offsets))[: len(names)]
                inside = np.arange(len(names)) + length <= offsets[row + 1]
                if single is None:
                    new = np.append(True, (names[1:] != names[:-1]) | (row[1:] != row[:-1])) & inside
                else:
                    new = np.isin(names.view(np.int64), single) & inside
                starts = np.flatnonzero(new)
                if not len(starts):
                    continue
                # Windows that cross the end of a text belong to no segment.
                windows = np.add.reduceat(inside.astype(np.int64), starts) if single is None else np.ones(len(starts), np.int64)
                up, down = _powers(len(hashes))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes) * up[:-1])])
                content = (sums[starts + windows + length - 1] - sums[starts]) * down[starts]
                ids = part.column("id").to_numpy()[row[starts]]
                place = (starts - offsets[row[starts]]).astype(np.int32)
                name = names[starts] if single is None else content
                columns = name.view(np.int64), content.view(np.int64), ids, place, windows.astype(np.int32)
                yield pa.record_batch([pa.array(c) for c in columns], ["name", "content", "id", "start", "windows"])

    return cut


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, offsets = split_words(part.column("text"))
                short = (word_hashes(words) >> np.uint64(32)).astype(np.uint32)
                tables = []
                for k, (id_, wanted) in enumerate(zip(part.column("id").to_pylist(), part.column("wanted").to_pylist())):
                    table = pd.DataFrame(json.loads(wanted))
                    table["id"] = id_
                    begin = offsets[k] + table["start"]
                    ends = begin + table["windows"] + length - 1
                    table["words"] = [short[a:b].tobytes() for a, b in zip(begin, ends)]
                    tables.append(table)
                if tables:
                    yield pa.RecordBatch.from_pandas(pd.concat(tables), schema=_CUT, preserve_index=False)

    return cut


_CUT = pa.schema(
    [("name", pa.int64()), ("content", pa.int64()), ("id", pa.int64()), ("start", pa.int32())]
    + [("windows", pa.int32()), ("words", pa.binary())]
)


def _searcher(length: int):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["id", "start"], ignore_index=True)
        index = SequenceIndex([np.frombuffer(w, np.uint32) for w in shard["words"]], shard["id"].to_numpy())
        long_enough = np.concatenate([[False], index.matches() >= length, [False]]).astype(np.int8)
        change = np.diff(long_enough)
        froms, tos = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        owner = np.searchsorted(index.begin, froms, side="right") - 1
        runs: list[list[dict]] = [[] for _ in range(len(shard))]
        for k, a, b in zip(owner, froms - index.begin[owner], tos - index.begin[owner]):
            runs[k].append({"from": int(a), "to": int(b)})
        out = shard[["name", "content", "windows"]].assign(runs=runs)
        return out[[bool(r) for r in runs]]

    return search


def _without(length: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, offsets = split_words(part.column("text"))
                change = np.zeros(len(words) + 1, np.int64)
                for begin, runs in zip(offsets, part.column("runs").to_pylist()):
                    for run in json.loads(runs or "[]"):
                        first, last = run.values()
                        change[begin + first] += 1
                        change[begin + last + length - 1] -= 1
                stays = np.cumsum(change[:-1]) == 0
                before = np.concatenate([[0], np.cumsum(stays)])[offsets]
                kept = pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(stays)))
                counts, left = np.diff(offsets), np.diff(before)
                columns = [part.column("id"), pa.array(counts), pa.array(counts - left), pc.binary_join(kept, " ")]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "kept"])

    return drop
