"""WARC archives and vector search against plain-Python versions."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from ontime.llm import vector_search, warc


def test_archives_are_a_round_trip(spark, scratch):
    # Invented pages; one holds text that looks like the start of a record.
    pages = {1: "<p>a</p>", 2: "WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\n", 3: None, 4: "", 5: "<p>a</p>", 6: "é\r\n"}
    rows = [(i, None if i == 2 else f"http://x/{i}\nA: b", t) for i, t in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.plan_captures(df, "page_id", "url", "html"), f"{scratch}/w", file_records=4)
    found = warc.assemble_captures(warc.read_records(spark, f"{scratch}/w")).select(
        warc.capture_of(F.col("capture_id")).alias("id"), "response", "request", "metadata",
        warc.payload(F.col("response.block")).alias("payload"),
    )
    found = {r["id"]: r for r in found.collect()}
    assert set(found) == set(pages)
    for i, row in found.items():
        body = (pages[i] or "").encode()
        largest = max(j for j, t in pages.items() if (t or "") == (pages[i] or ""))
        assert row["response"]["type"] == ("response" if i == largest else "revisit")
        assert bytes(row["payload"]) == (body if i == largest else b"")
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row["response"]["headers"]["warc-payload-digest"] == f"sha1:{digest}"
        assert row["request"]["type"] == "request" and row["metadata"]["type"] == "metadata"


def test_records_compressed_one_by_one():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\n"
    found = list(warc.parse_records(gzip.compress(record) + gzip.compress(record)))
    assert [(r[0], r[1], r[4]) for r in found] == [("<a>", "metadata", b"xyz")] * 2


def test_top_k_equals_a_full_scan(spark):
    vectors = {k: [((k * 37 + d * 11) % 19 - 9) / 8 for d in range(4)] for k in range(120)}
    vectors |= {200: None, 201: [1.0, None], 202: [float("nan")] * 4, 203: [float("inf")] * 4, 204: [2.0], 205: vectors[3]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<float>")
    df = df.select("vec_id", vector_search.quantised(F.col("v")).alias("vector"))
    whole = {r["vec_id"]: r["vector"] for r in df.collect() if r["vector"] is not None}
    assert set(whole) == set(range(120)) | {204, 205}
    found = vector_search.exact_top_k(df.where("vec_id % 20 = 0"), df, k=5, range_rows=40, query_rows=3, block_rows=8)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 120, 20):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:5]]
