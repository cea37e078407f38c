"""Count a tokenizer's tokens in every text without keeping any ids.

A byte-level tokenizer never joins what stands on either side of a place where
white space begins. Texts are cut there into pre-tokens, mostly words with the
blank before them. Each distinct pre-token of the corpus is tokenised once, and
a text's count is the sum over its pre-tokens: how often it has one, times how
many tokens that one takes.

The most frequent pre-tokens are broadcast, and each text adds them up where it
is read. Only the rare ones are shuffled to be joined, so no key of that join
is a hot one.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ontime.llm.durable import written
from ontime.llm.words import text_slices

#: Unicode white space, as the tokenizers' patterns see it.
_SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PRE_TOKEN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def special_pattern(tokenizer) -> str | None:
    """A pattern for the special strings that the tokenizer finds inside texts; None if it has none.

    Raises ValueError for a tokenizer whose pre-tokens can't be counted apart:
    one that normalises texts, isn't byte-level, or strips around special strings.
    """
    spec = json.loads(tokenizer.to_str())
    cuts = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or cuts.get("type") != "ByteLevel" or cuts["add_prefix_space"] or not cuts["use_regex"]:
        raise ValueError("only byte-level tokenizers without a normaliser or an added first blank are supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("special strings that take up white space or whole words are not supported")
    return "|".join(re.escape(t["content"]) for t in sorted(spec["added_tokens"], key=lambda t: -len(t["content"]))) or None


def pre_tokens(text: str, special: re.Pattern | None = None) -> list[str]:
    """The text in parts that are tokenised independently; special strings are parts of their own."""
    if special is None or not special.search(text):
        return _PRE_TOKEN.findall(text)
    out, at = [], 0
    for match in special.finditer(text):
        out += _PRE_TOKEN.findall(text[at : match.start()])
        out.append(match.group())
        at = match.end()
    return out + _PRE_TOKEN.findall(text[at:])


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    common: int = 200_000,
    common_bytes: int = 64,
) -> DataFrame:
    """The number of bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    ``tokenizer_path`` is a file of the ``tokenizers`` library, readable on
    every executor. Begin and end tokens aren't counted; special strings inside
    a text count as the library reads them. A NULL or empty text has 0 bytes and
    0 tokens. Rows with equal ids, NULL included, count together as one document.
    At most ``common`` pre-tokens of at most ``common_bytes`` bytes are broadcast.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    special = special_pattern(Tokenizer.from_file(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    seen = rows.select("text").mapInArrow(_distinct(special), "token string, texts long")
    counted = seen.groupBy("token").agg(F.sum("texts").alias("texts")).mapInArrow(
        _token_counter(tokenizer_path), "token string, texts long, pieces long"
    )
    pieces = written(counted, "pre-tokens")

    frequent = _most_frequent(pieces.where(F.octet_length("token") <= common_bytes), common)
    known = spark.sparkContext.broadcast(dict(map(tuple, frequent.select("token", "pieces").collect())))

    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("token", StringType())])
    for name in ("times", "n_bytes", "n_tokens"):
        schema.add(StructField(name, LongType()))
    frequencies = rows.mapInArrow(_frequencies(special, known), schema)
    # A text's sum over frequent pre-tokens has no pre-token to join; keys that match nothing spread these rows evenly.
    key = F.coalesce("token", F.concat(F.lit("\0 "), F.xxhash64("id").cast("string")))
    joined = frequencies.withColumn("token", key).join(pieces.select("token", "pieces"), "token", "left")
    rare = F.col("times") * F.coalesce("pieces", F.lit(0))
    return (
        joined.groupBy("id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n_tokens") + rare).alias("n_tokens"))
        .withColumnRenamed("id", id_col)
    )


def _most_frequent(pieces: DataFrame, limit: int) -> DataFrame:
    """The pre-tokens above a number of texts that at most ``limit`` of them reach."""
    level = F.floor(16 * F.log2("texts"))
    kept, lowest = 0, None
    for found, n in sorted(map(tuple, pieces.groupBy(level).count().collect()), reverse=True):
        kept += n
        if kept > limit:
            break
        lowest = found
    return pieces.where(F.lit(False) if lowest is None else level >= lowest)


def _distinct(special: str | None, max_tokens: int = 100_000) -> Callable:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(special) if special else None
        texts: Counter[str] = Counter()
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                for text in part.column("text").to_pylist():
                    texts.update(set(pre_tokens(text or "", pattern)))
                if len(texts) > max_tokens:
                    # Frequent ones stay, as they would only be sent again and again.
                    rare = Counter({t: n for t, n in texts.items() if n <= 2})
                    yield from _counts(rare)
                    texts = Counter({t: n for t, n in texts.items() if n > 2})
        yield from _counts(texts)

    return collect


def _counts(texts: Counter[str], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    tokens, counts = list(texts), list(texts.values())
    for at in range(0, len(tokens), rows):
        columns = [pa.array(tokens[at : at + rows], pa.string()), pa.array(counts[at : at + rows], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["token", "texts"])


def _token_counter(path: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for part in text_slices(batch, "token", 1 << 16):
                found = tokenizer.encode_batch_fast(part.column("token").to_pylist(), add_special_tokens=False)
                yield part.append_column("pieces", pa.array([len(e) for e in found], pa.int64()))

    return count


def _frequencies(special: str | None, common) -> Callable:
    """Per text its size and the tokens of its frequent pre-tokens, then a row for each of its rare pre-tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(special) if special else None
        pieces = common.value
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                sums, rows, tokens, times = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    total = 0
                    for token, n in Counter(pre_tokens(text or "", pattern)).items():
                        if token in pieces:
                            total += n * pieces[token]
                        else:
                            rows.append(row)
                            tokens.append(token)
                            times.append(n)
                    sums.append(total)
                ids, none = part.column("id"), [0] * len(rows)
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                whole = [ids, pa.nulls(len(ids), pa.string()), pa.array([0] * len(ids), pa.int64()), sizes]
                yield _frequency_batch([*whole, pa.array(sums, pa.int64())])
                rare = [ids.take(pa.array(rows, pa.int64())), pa.array(tokens, pa.string()), pa.array(times, pa.int64())]
                yield _frequency_batch([*rare, pa.array(none, pa.int64()), pa.array(none, pa.int64())])

    return count


def _frequency_batch(columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, ["id", "token", "times", "n_bytes", "n_tokens"])
