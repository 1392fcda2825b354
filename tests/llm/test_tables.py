"""Vector search, URL verdicts, archives and the whole pipeline."""

import gzip
import hashlib
import io
import math

import pytest

from barometer.llm import hosts, topk, warc


def test_top_k_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk, "RANGE", 16)
    monkeypatch.setattr(topk, "BLOCK", 4)
    rows = [(k, [math.sin(k * j) for j in range(1, 7)]) for k in range(60)] + [(60, None), (61, [None] * 6), (62, [math.nan] * 6), (63, [1.0])]
    rows += [(100 + k, rows[k][1]) for k in range(5)] + [rows[3]]  # ties and a repeated row
    whole = topk.whole(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    vectors = {row.vec_id: row.vector for row in whole.collect()}
    got = sorted(tuple(row) for row in topk.nearest(whole, whole.filter("vec_id % 3 = 0")).collect())
    want = []
    for name, query in vectors.items():
        if name % 3 == 0:
            near = sorted((-sum(a * b for a, b in zip(query, other, strict=True)), key) for key, other in vectors.items()
                          if key != name and len(other) == len(query))
            want += [(name, place, key, -score) for place, (score, key) in enumerate(near[:5], 1)]
    assert got == sorted(want)
    assert topk.nearest(whole.limit(0), whole).count() == 0


def test_longest_rule_decides(spark):
    urls = [None, "no scheme", "HTTP://A.Example.COM/en/1?x", "http://www.example.com/en/", "http://x.net?a/es/", "http://b.net/es/1#q",
            "http://com", "http://notexample.com/en/", "a\n://b.net/fr/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = hosts.with_host(frame).withColumn("match", hosts.matching_rule()).orderBy("page_id").collect()
    assert [row.match and row.match.rule for row in rows] == [
        None, None, "example.com/en/", "www.example.com/en/", None, "net/es/", None, "com/", "net/fr/"]
    assert (rows[2].host, rows[2].path) == ("a.example.com", "/en/1") and (rows[0].host, rows[4].path) == ("", "")


def test_hosts_with_a_bad_record_are_blocked(spark):
    outcomes = [("bad.example.org", 1)] * 60 + [(f"h{k}.good.org", 0) for k in range(60)] * 3 + [("few.good.org", 1), ("new.good.org", None), ("", None)]
    frame = spark.createDataFrame(outcomes, "host string, bad int")
    found = {row.host: row for row in hosts.reputation(frame).collect()}
    assert found["bad.example.org"].bad_bound > 0.5 > found["few.good.org"].bad_bound
    assert found["h1.good.org"].bad_share < found["new.good.org"].bad_share < found["bad.example.org"].bad_share
    pages = hosts.with_host(spark.createDataFrame([(1, "http://bad.example.org/x"), (2, "http://unseen.org/")], "page_id int, url string"))
    assert {row.page_id: row.verdict for row in hosts.judged(pages, hosts.reputation(frame)).collect()} == {1: "block", 2: "allow"}
    assert hosts.reputation(frame.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    html = {1: "<p>é🙂\r\n\r\nWARC/1.1\r\n" + "x" * 990, 3: "short", 4: "short", 5: None, 6: "long é " * 30_000}
    html |= {2: html[1], 7: html[1], 8: html[6]}
    rows = [(page, f"http://a/{page}\r\nX: y" if page != 5 else None, text) for page, text in html.items()] + [(3, "http://a/3", "short")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = sorted(tuple("" if value is None else value for value in row) for row in warc.read_archives(spark, path).drop("url").collect())
    want = []
    for page, _, text in rows:
        body, first = (text or "").encode(), {1: 7, 2: 7, 6: 8}.get(page, "")
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if first else "response", first))
    assert got == sorted(want)


def test_broken_archives_are_reported():
    with pytest.raises(ValueError, match="broken record"):
        list(warc.records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 1\r\n\r\nabcdefg")))


def test_archives_of_other_writers_are_read_whole(spark, tmp_path):
    """Made-up records, each compressed on its own, with header names in lower case."""
    page = "HTTP/1.1 200 OK\r\ncontent-length: {}\r\n\r\n{}"
    blocks = [("warcinfo", "software: x")] + [("request", "GET / HTTP/1.1\r\n\r\n"), ("response", page.format(5, "a\r\n\r\n")),
                                              ("response", "HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n")]
    members = [gzip.compress(f"WARC/1.0\r\nwarc-type: {kind}\r\nwarc-record-id: <urn:{k}>\r\nwarc-target-uri:http://a/{k}\r\n"
                             f"content-length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()) for k, (kind, block) in enumerate(blocks)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    got = {row.url: (row.page_id, row.payload_bytes, row.payload_digest) for row in warc.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"http://a/2": (None, 5, hashlib.sha1(b"a\r\n\r\n").hexdigest()), "http://a/3": (None, 3, hashlib.sha1(b"abc").hexdigest())}


def test_archives_of_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_pipeline_drops_masks_and_packs(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    count, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    assert 0.5 * count < docs.count() < count
    assert corpus_pipeline.run(spark, small).select("doc_id").distinct().count() == docs.count()
