"""Remove lines that repeat an earlier line, word for word or nearly so.

An exact set-similarity join on the words of each line: words are ordered by
rarity, and two similar lines must share one of their first words, at places
near enough to the front, and have a like number of words. A sketch of each
line's words rules out most of the other pairs. Only lines that have a partner
after these filters are read again, to verify their Jaccard similarity. No
pairs are listed: a line goes once one earlier line is found to be similar, so
that a large family of similar lines costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.bit_filter import with_possible
from ontime.llm.durable import broadcast_if_small, saved, written
from ontime.llm.shingle_join import COUNTERS, common_shingles, prefix_length, shingle_sets
from ontime.llm.words import mix, shingle_hashes, split_words, text_slices, word_hashes

_LINE = "id long, line int, node long, n int, low long, high long, firsts array<int>"
# All entries are shuffled, so they are narrow: one number holds the word and the size of its set,
# and nothing names the set, as size and sketch tell nearly all sets apart.
_ENTRY = "cell long, word_n long, place int, low long, high long"
_SKETCH = ["n", "low", "high"]
_WORDS = "id long, line int, node long, n int, low long, high long, words binary"
#: Bytes kept of each word's hash to verify similarities.
_WORD_BYTES = 5
#: Entries of first words that one task compares at a time.
_CELL_ENTRIES = 1 << 16


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, tile_lines: int = 8192
) -> DataFrame:
    """Drop each line that is similar to an earlier one: in a smaller document, or further up.

    Similar means that the sets of their words, with A-Z in lower case, have a
    Jaccard similarity of at least ``percent`` hundredths. Lines are judged as
    they came in. Returns ``id_col``, ``n_lines``, ``n_removed`` and ``text``.
    Lines without words stay; a NULL text stays NULL. Ids must be unique 64-bit
    integers; other columns are ignored. Where more than ``tile_lines`` lines
    share a first word, they are compared tile by tile, in several tasks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counters = docs.sparkSession.sparkContext.broadcast(common_shingles(rows, 1))
    lines = written(rows.mapInArrow(_lines(percent, counters), _LINE), "lines")
    kinds = written(
        lines.groupBy("node")
        .agg(
            F.min(F.struct("id", "line")).alias("first"),
            F.count("*").alias("copies"),
            F.any_value(F.struct("n", "low", "high", "firsts")).alias("words"),
        )
        .select("node", "first", "copies", "words.*"),
        "line-sets",
    )
    late = saved(_with_earlier_partner(rows, kinds, percent, tile_lines))
    repeated = kinds.select("node", "first", "copies").join(
        broadcast_if_small(late.withColumn("late", F.lit(True))), "node", "left"
    )
    repeated = saved(repeated.where("late OR copies > 1").select("node", "first", "late"))
    gone = (
        lines.select("id", "line", "node")
        .join(broadcast_if_small(repeated), "node")
        .where(F.col("late").isNotNull() | (F.struct("id", "line") > F.col("first")))
        .groupBy("id")
        .agg(F.collect_list("line").alias("gone"))
    )
    gone = saved(gone)
    # Texts that lose no line are not shuffled.
    texts = with_possible(rows, gone, "id")
    touched = texts.where("possible").join(gone, "id", "left").select("id", "text", "gone")
    others = texts.where("NOT possible").select("id", "text", F.lit(None).cast("array<int>").alias("gone"))
    every = F.split("text", "\n")
    stays = F.filter(every, lambda _, k: ~F.array_contains("gone", k))
    return touched.unionByName(others).select(
        F.col("id").alias(id_col),
        F.coalesce(F.size(every), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
    )


def _with_earlier_partner(rows: DataFrame, kinds: DataFrame, percent: int, tile_lines: int) -> DataFrame:
    """The ``node`` of each set of words that is similar to the set of an earlier line."""
    entries = kinds.select(*_SKETCH, F.posexplode("firsts").alias("place", "word"))
    sharing = entries.groupBy("word").agg(F.count("*").alias("lines"))
    crowded = saved(sharing.where(F.col("lines") > tile_lines).select("word", F.ceil(F.col("lines") / tile_lines).alias("tiles")))
    bins = (kinds.agg(F.sum(F.size("firsts"))).first()[0] or 0) // _CELL_ENTRIES + 1
    # Rare words share a cell; for a crowded one, each pair of its tiles is a cell.
    tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64(*_SKETCH), tiles)
    cells = (
        entries.join(broadcast_if_small(crowded), "word", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
        .withColumn(
            "cell",
            F.when(tiles == 1, F.pmod(F.xxhash64("word"), F.lit(bins))).otherwise(
                F.xxhash64("word", F.least(tile, "other"), F.greatest(tile, "other"))
            ),
        )
        .select("cell", (F.shiftleft(F.col("word").cast("long"), 32) + F.col("n")).alias("word_n"), "place", "low", "high")
    )
    able = saved(cells.groupBy("cell").applyInPandas(_partnered(percent), _ENTRY))
    able = able.withColumn("n", F.col("word_n").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))
    sketches = broadcast_if_small(saved(able.select(*_SKETCH).distinct()))
    wanted = saved(kinds.select("first.*", "node", *_SKETCH).join(sketches, _SKETCH).select("id", "line", "node", *_SKETCH))
    texts = (
        with_possible(rows, wanted, "id")
        .where("possible")
        .select("id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .join(broadcast_if_small(wanted), ["id", "line"])
    )
    sets = texts.select("id", "line", "node", *_SKETCH, "text").mapInArrow(_word_sets, _WORDS)
    return able.join(sets, _SKETCH).drop("n").groupBy("cell").applyInPandas(_later(percent), "node long").distinct()


def _lines(percent: int, counters):
    """Each line with words: its place, the name, size and sketch of its set of words, and the rarest of these.

    The sketch has a bit for each of 128 groups of words: whether the line has an odd number of them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lists = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
                counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                ids = np.repeat(part.column("id").to_numpy(), counts)
                place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
                words, offsets = split_words(pc.ascii_lower(lists.flatten()))
                if not len(words):
                    continue
                coded = words.dictionary_encode()
                values = shingle_hashes(word_hashes(coded.dictionary), 1)
                # Number the words by rarity: one sort then puts each line's words in order and repeats side by side.
                order = np.lexsort((mix(values), counters.value[(values % np.uint64(COUNTERS)).astype(np.int64)]))
                number = np.empty(len(order), np.int64)
                number[order] = np.arange(len(order))
                spots = np.repeat(np.arange(len(ids)), np.diff(offsets)) * len(order)
                spots += number[coded.indices.to_numpy(zero_copy_only=False)]
                spots.sort()
                rows, numbers = np.divmod(spots[np.append(True, spots[1:] != spots[:-1])], len(order))
                sizes = np.bincount(rows, minlength=len(ids))
                kept, starts = sizes > 0, np.cumsum(sizes) - sizes
                mixed = mix(values)[order][numbers]
                nodes = mix(np.add.reduceat(mixed, starts[kept]) + sizes[kept].astype(np.uint64)).view(np.int64)
                bit = np.uint64(1) << (mixed & np.uint64(63))
                upper = (mixed >> np.uint64(6)) & np.uint64(1) == 1
                sketch = [np.bitwise_xor.reduceat(np.where(h, bit, np.uint64(0)), starts[kept]) for h in (~upper, upper)]
                # Sets so small that only an equal one is similar need no first words.
                alone = (sizes * 100 // percent == sizes) & (-(-sizes * percent // 100) == sizes)
                length = np.where(alone, 0, prefix_length(sizes, percent))
                firsts = numbers[np.arange(len(rows)) - starts[rows] < length[rows]]
                words = (values[order][firsts] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                offsets = pa.array(np.append(0, np.cumsum(length[kept])), pa.int32())
                columns = [pa.array(ids[kept]), pa.array(place[kept], pa.int32()), pa.array(nodes)]
                columns += [pa.array(sizes[kept], pa.int32()), *(pa.array(s.view(np.int64)) for s in sketch)]
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(words)))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "line", "node", "n", "low", "high", "firsts"])

    return cut


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows, values = shingle_sets(part.column("text"), 1)
            ends = np.cumsum(np.bincount(rows, minlength=part.num_rows))
            short = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
            words = pa.array([x.tobytes() for x in np.split(short, ends[:-1])], pa.binary())
            names = ["id", "line", "node", *_SKETCH]
            yield pa.record_batch([*(part.column(c) for c in names), words], [*names, "words"])


def _near_pairs(cell: pd.DataFrame, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that pass all filters, in a cell sorted by word and size; near neighbours come first."""
    word_n, place = cell["word_n"].to_numpy(), cell["place"].to_numpy()
    word, n = word_n >> 32, word_n & 0xFFFFFFFF
    low, high = (np.ascontiguousarray(cell[c].to_numpy()).view(np.uint64) for c in ("low", "high"))
    a, step = np.arange(len(cell)), 0
    while len(a):
        step += 1
        a = a[a + step < len(word)]
        a = a[(word[a] == word[a + step]) & (percent * n[a + step] <= 100 * n[a])]
        b = a + step
        # Similar sets differ in at most this many words, and all words before the first shared one differ.
        apart = (n[a] + n[b]) * (100 - percent) // (100 + percent)
        differ = np.bitwise_count(low[a] ^ low[b]).astype(np.int64) + np.bitwise_count(high[a] ^ high[b])
        near = (place[a] + place[b] <= apart) & (differ <= apart)
        yield a[near], b[near]


def _partnered(percent: int):
    """The entries of a cell that have a partner."""

    def find(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["word_n", "low"], ignore_index=True)
        found = np.zeros(len(cell), bool)
        for a, b in _near_pairs(cell, percent):
            found[a] = found[b] = True
        return cell[found].drop_duplicates()

    return find


def _later(percent: int):
    """The sets of a cell that are similar to an earlier line's."""

    def find(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["word_n", "node"], ignore_index=True)
        nodes, first, own = np.unique(cell["node"].to_numpy(), return_index=True, return_inverse=True)
        words = [frozenset(np.frombuffer(w, f"V{_WORD_BYTES}").tolist()) for w in cell["words"].iloc[first]]
        age = np.empty(len(nodes), np.int64)
        age[np.lexsort((cell["line"].to_numpy()[first], cell["id"].to_numpy()[first]))] = np.arange(len(nodes))
        late = np.zeros(len(nodes), bool)
        for a, b in _near_pairs(cell, percent):
            x, y = own[a], own[b]
            x, y = np.where(age[x] < age[y], x, y), np.where(age[x] < age[y], y, x)
            still = ~late[y] & (x != y)
            for earlier, later in zip(x[still].tolist(), y[still].tolist()):
                both = len(words[earlier] & words[later])
                if 100 * both >= percent * (len(words[earlier]) + len(words[later]) - both):
                    late[later] = True
        return pd.DataFrame({"node": nodes[late]}, dtype="int64")

    return find
