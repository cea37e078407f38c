"""The operators applied to whole tables of a Parquet folder, one function of ``(spark, folder)`` each.

A folder holds ``documents.parquet`` (doc_id, text, source), ``labels.parquet``
(doc_id, toxic), ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm import (
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    packing,
    repeated_passages,
    shingle_join,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from ontime.llm.durable import saved
from ontime.sources import workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, case of A-Z aside, and which of each group stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digests = docs.select("doc_id", F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, read back and assembled: its payload's size and digest, and what it revisits."""
    pages = read_table(spark, folder, "pages")
    archives = f"{workspace.fresh_folder(spark, 'archives')}/warc"
    warc.write_archives(warc.plan_captures(pages, "page_id", "url", "html"), archives)
    captures = warc.assemble_captures(warc.read_records(spark, archives))
    response, about = F.col("response"), F.col("metadata.block").cast("string")
    body = warc.payload(response["block"])
    whole = response["type"] == "response"
    stated = F.regexp_extract(response["headers"]["warc-payload-digest"], "^sha1:(.*)$", 1)
    return captures.select(
        warc.capture_of(F.col("capture_id")).alias("page_id"),
        F.when(whole, F.octet_length(body)).otherwise(F.regexp_extract(about, r"payloadBytes: (\d+)", 1)).cast("long").alias("payload_bytes"),
        F.when(whole, warc.base32_sha1(body)).otherwise(stated).alias("payload_digest"),
        response["type"].alias("record_type"),
        warc.capture_of(response["headers"]["warc-refers-to"]).alias("refers_to"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def toxicity_training_rows(docs: DataFrame, labels: DataFrame, toxic: int = 1000, clean: int = 2000) -> tuple[DataFrame, float | None]:
    """A bounded sample of labelled texts to learn from, and the share of toxic ones among all labelled rows.

    Takes at most ``toxic`` and ``clean`` rows of either label, by a hash of
    the id. A third of the ids, those whose CRC-32 leaves 1 when divided by 3,
    is never used, so that it can measure the model.
    """
    usable = saved(labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label")))
    order = F.xxhash64("doc_id", F.lit("sample"))
    parts = [usable.where(F.col("label") == label).orderBy(order).limit(n) for label, n in ((1, toxic), (0, clean))]
    sample = parts[0].unionByName(parts[1])
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    return texts, usable.agg(F.avg("label")).first()[0]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model trained on a sample of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    texts, share = toxicity_training_rows(docs, read_table(spark, folder, "labels"))
    model = toxicity.train_toxicity(texts, base_rate=share)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in sequences of 2048: where each piece of a document lies."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), packing.default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector id."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.exact_top_k(vectors.where("vec_id % 100 = 0"), vectors)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.9 on three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words that stand in 50 or more consecutive words of an earlier one."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier line."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in tokens of the byte-level vocabulary in ``TOKENIZER_DIR``, and whether it exceeds 1024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
