"""Streaming upsert: stops and restarts over growing delivery files end at the batch merge."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq

import oracle
from panelcast.jobs import facts_jobs
from panelcast.session import fresh_dir
from panelcast.sources import facts as facts_src
from panelcast.sources.tables import read_table
from panelcast.streaming import fact_stream


def _run(spark, src, table_dir, checkpoint):
    q = fact_stream.start_fact_stream(spark, src, table_dir, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()


def test_restarted_stream_equals_batch_merge(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    feed = pq.read_table(f"{root}/sell_in.parquet").sort_by("load_ts")
    n = feed.num_rows
    cuts = [0, n // 3, (2 * n) // 3, n]
    src = tempfile.mkdtemp(prefix="feed-")
    base = fresh_dir(spark, "test_stream")
    table_dir, checkpoint = f"{base}/table", f"{base}/checkpoint"
    for i in range(2):
        pq.write_table(feed.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{src}/delivery_{i}.parquet")
    _run(spark, src, table_dir, checkpoint)
    pq.write_table(feed.slice(cuts[2], n - cuts[2]), f"{src}/delivery_2.parquet")
    _run(spark, src, table_dir, checkpoint)
    _run(spark, src, table_dir, checkpoint)
    oracle.assert_same(fact_stream.current_table(spark, table_dir), oracle.duck(root),
                       facts_jobs.UPSERT_SELL_IN_FACTS_SQL)
    _, bad = facts_src.validate_sell_in(read_table(spark, root, "sell_in"))
    quarantined = fact_stream.quarantine_table(spark, table_dir)
    assert (quarantined.count() if quarantined is not None else 0) == bad.count()
