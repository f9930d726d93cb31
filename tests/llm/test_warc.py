import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import warc


@pytest.fixture(params=["10m", "-1"], ids=["payloads stay", "payloads are shuffled"])
def broadcast_limit(spark, request):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("least", [0, 10])
def test_archives_round_trip(spark, scratch_dir, broadcast_limit, least):
    # made-up pages: equal, null, empty and header-like payloads, and odd addresses
    pages = [(1, "http://a.example/x y\r\nWARC-Type: forged", "<p>é</p>" * 4), (2, None, "<p>é</p>" * 4), (3, "http://b.example", None),
             (4, "http://b.example", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (7, "u", "tiny"), (8, "u", "tiny"),
             (9, "u", "long " * 100_000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, file string")
    index = warc.write_archives(frame, f"file://{scratch_dir}", least_revisit_bytes=least, file_bytes=2000)
    rows = {r["page_id"]: r for r in warc.read_records(index).collect()}
    payloads = {p: (h or "").encode() for p, _, h in pages}
    assert sorted(rows) == sorted(payloads)
    for page, payload in payloads.items():
        row, keeper = rows[page], max(p for p, x in payloads.items() if x == payload)
        response = keeper == page or len(payload) < least
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if response else ("revisit", keeper))
        assert row["payload"] == (payload if response else None)
    some = warc.read_records(index.filter(F.col("page_id").isin(5, 9)), with_payload=False)
    assert sorted(r["page_id"] for r in some.collect()) == [5, 9] and "payload" not in some.columns
    assert warc.read_records(warc.write_archives(frame.limit(0), f"file://{scratch_dir}")).count() == 0


def test_near_ranges_are_read_together():
    assert list(warc.joined_ranges([0, 10, 500, 510], [10, 10, 10, 10], gap=50, most=1000)) == [(0, 2), (2, 4)]
    assert list(warc.joined_ranges([0, 10, 20], [10, 10, 10], gap=50, most=20)) == [(0, 2), (2, 3)]
    assert list(warc.joined_ranges([], [])) == []
