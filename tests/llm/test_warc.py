"""Archives hold exactly the pages that were written."""

import base64
import hashlib

from listenlake.llm import warc
from listenlake.session import fresh_dir


def test_round_trip_in_small_chunks(spark):
    rows = [(5, "http://a b/", "same é"), (2, None, "same é"), (9, "http://c/", "same é"), (3, "u", None), (4, "u", ""),
            (1, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 40), (7, "u", "x" * 100_000), (8, "u", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = fresh_dir(spark, "warc-test")
    archives = warc.write_archives(warc.to_chunks(warc.with_record_types(pages), 7), folder, archive_bytes=300)
    assert sum(r.records for r in archives.collect()) == len(rows) and archives.count() > 1
    chunks = sorted(warc.read_archives(archives, folder, 11).collect(), key=lambda r: (r.page_id, r.chunk_no))
    assert max(len(r.data) for r in chunks) == 11
    payload = {i: (html or "").encode() for i, _, html in rows}
    first = {i: min(j for j in payload if payload[j] == payload[i]) for i in payload}
    for i in payload:
        own = [r for r in chunks if r.page_id == i]
        assert [r.chunk_no for r in own] == list(range(len(own))) and [r.last for r in own] == [False] * (len(own) - 1) + [True]
        revisit = first[i] != i
        assert b"".join(r.data for r in own) == (b"" if revisit else payload[i])
        assert (own[-1].record_type, own[-1].refers_to) == (("revisit", first[i]) if revisit else ("response", None))
        assert own[-1].payload_bytes == len(payload[i])
        assert own[-1].payload_digest == base64.b32encode(hashlib.sha1(payload[i]).digest()).decode()


def test_small_payloads_are_not_revisited_and_no_pages_give_no_archives(spark, tiny):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    kinds = {r.page_id: r.record_type for r in warc.with_record_types(pages, least_bytes=3).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    folder = fresh_dir(spark, "warc-test")
    archives = warc.write_archives(warc.to_chunks(warc.with_record_types(pages.limit(0))), folder)
    assert warc.read_archives(archives, folder).count() == 0
    assert warc.archived_pages_job(spark, tiny).count() == spark.read.parquet(f"{tiny}/pages.parquet").count()
