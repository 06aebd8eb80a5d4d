"""The personal-data query over stored documents; all personal data is made up."""

from __future__ import annotations

import hashlib
import time

from panelcast.llm import personal_data
from panelcast.session import fresh_dir


def query(spark, rows):
    root = fresh_dir(spark, "test-documents")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    return {r["doc_id"]: r for r in personal_data.personal_data(spark, root).collect()}


def test_each_kind_is_counted(spark):
    parts = [("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("", "12 13"), ("email", "c@d.fr"),
             ("phone", "+1 (555) 010-9999"), ("phone", "+49 30 1234567"), ("ip", "9.9.9.9"), ("email", "e@f.gh")]
    text = " é, ".join(value for _, value in parts)
    got = query(spark, [(1, text), (2, None), (3, "no data")])
    assert tuple(got[1])[:5] == (1, 3, 2, 1, 2)
    spans = [f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in parts if kind]
    assert got[1]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert all(span in got[1]["spans"].split(",") for span in spans)
    for i in (2, 3):
        assert tuple(got[i]) == (i, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_long_tables_of_numbers_take_time_in_proportion(spark):
    query(spark, [(1, "12 word")])
    begin = time.time()
    got = query(spark, [(1, "12 word " * 60_000 + "a@b.co")])
    assert tuple(got[1])[1:5] == (1, 0, 0, 0) and "email:480000:480006" in got[1]["spans"]
    assert time.time() - begin < 60
