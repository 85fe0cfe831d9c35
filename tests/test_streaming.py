"""Streaming roll-ups: tips arriving in two files through one checkpoint end
with the same totals as the batch job over all tips, and a rerun with no new
files leaves them unchanged."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forkcast.plans import flatten
from forkcast.sources.schemas import TIPS
from forkcast.sources.tables import Tables
from forkcast.streaming import tips as streaming


def test_tip_totals_stream_is_incremental(spark, sf001, tmp_path):
    tips = Tables(spark, sf001).tips
    inbox = tmp_path / "inbox"
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    first = tips.where(F.pmod(F.xxhash64("user_id", "text"), F.lit(2)) == 0)
    second = tips.exceptAll(first)
    # The file source lists the files in the folder itself, so each arrival
    # is one Parquet file (the test tables are small).
    inbox.mkdir()
    pq.write_table(first.toArrow(), str(inbox / "tips-part1.parquet"))

    def run():
        state = streaming.tip_totals_state(streaming.tip_stream(spark, str(inbox)))
        streaming.follow(state, result, ckpt)
        return sorted(tuple(r) for r in streaming.newest(spark.read.parquet(result), "business_id")
                      .select("business_id", "total_num_tip_likes", "total_num_tips").collect())

    partial = run()
    want_partial = sorted(tuple(r) for r in flatten.tip_totals(first)
                          .select("business_id", "total_num_tip_likes", "total_num_tips").collect())
    assert partial == want_partial

    pq.write_table(second.toArrow(), str(inbox / "tips-part2.parquet"))
    full = run()
    want = sorted(tuple(r) for r in flatten.tip_totals(tips)
                  .select("business_id", "total_num_tip_likes", "total_num_tips").collect())
    assert full == want
    assert run() == want


def test_batches_write_changed_keys_only(spark, tmp_path):
    inbox, changes, ckpt = tmp_path / "inbox", str(tmp_path / "changes"), str(tmp_path / "checkpoint")
    inbox.mkdir()
    for i, ids in enumerate(["aab", "bc"]):
        tips = spark.createDataFrame([("x", "2015-01-01", 1, b, "u") for b in ids], TIPS)
        pq.write_table(tips.toArrow(), str(inbox / f"{i}.parquet"))
        streaming.follow(streaming.tip_totals_state(streaming.tip_stream(spark, str(inbox))), changes, ckpt)
    written = spark.read.parquet(changes)
    assert sorted((r.business_id, r.total_num_tips) for r in written.collect()) == [("a", 2), ("b", 1), ("b", 2), ("c", 1)]
    # A batch replayed after a failure writes its rows again.
    again = written.union(written.where("business_id = 'b' and total_num_tips = 2"))
    assert sorted(map(tuple, streaming.newest(again, "business_id").collect())) == [("a", 2.0, 2), ("b", 2.0, 2), ("c", 1.0, 1)]
