"""Laws of rendezvous sharding."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listenlake.llm import numbering, rendezvous


def test_shares_follow_weights_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id")) \
        .withColumn("a", rendezvous.shard_of("doc_id", [1, 2, 0, 1])).withColumn("b", rendezvous.shard_of("doc_id", [1, 2, 0, 1, 2]))
    got = rows.collect()
    share = Counter(r.a for r in got)
    assert set(share) == {0, 1, 3}
    assert abs(share[1] / 40_000 - 0.5) < 0.02 and abs(share[0] / 40_000 - 0.25) < 0.02
    assert all(r.b in (r.a, 4) for r in got)
    assert abs(sum(r.b == 4 for r in got) / 40_000 - 1 / 3) < 0.02


def test_bad_weights_are_refused():
    for weights in ([], [0.0], [1.0, -1.0]):
        with pytest.raises(ValueError):
            rendezvous.shard_of("doc_id", weights)


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("g"))
    for block in (10, 100_000):
        got = numbering.number_rows(rows, ["g"], ["id"], rows_per_block=block).collect()
        for g in ("hot", None):
            numbers = sorted(r.number for r in got if r.g == g)
            assert numbers == list(range(len(numbers)))
    assert numbering.number_rows(rows.limit(0), ["g"], ["id"]).count() == 0


def test_document_shards(spark, tiny, tmp_path):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    got = rendezvous.document_shards_job(spark, tiny).collect()
    assert len(got) == len(docs)
    for r in got:
        text = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 16) and 0 <= r.shard < 16
    for shard in range(16):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert rendezvous.document_shards_job(spark, str(tmp_path)).count() == 3
