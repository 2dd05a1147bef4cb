import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from llm import warc


def test_pages_survive_the_round_trip(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 3_000_000, "a\r\n\r\nWARC/1.1\r\n", "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nx: ü", h, "extra") for i, h in enumerate(html)], "page_id bigint, url string, html string, sha string")
    paths = warc.write_archives(pages, f"{scratch}/archives")
    rows = {int(r.page_id): r for r in warc.read_archives(paths).collect()}
    for i, h in enumerate(html):
        data, r = (h or "").encode(), rows[i]
        assert r.intact and r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = min(k for k, x in enumerate(html) if (x or "") == (h or ""))
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert r.payload == (data if first == i else None)
    small = warc.archive_round_trip(pages, least_bytes=5).collect()
    assert {r.page_id for r in small if r.record_type == "revisit"} == {1, 6}
    assert warc.archive_round_trip(pages.where("false")).count() == 0


def test_archives_are_read_by_several_tasks(spark, scratch):
    pages = spark.range(40).selectExpr("id AS page_id", "'http://a/' AS url", "repeat(uuid(), 50) AS html").repartition(8)
    paths = warc.write_archives(pages, f"{scratch}/archives")
    tasks = warc.read_archives(paths).select(F.spark_partition_id().alias("task")).distinct().count()
    assert paths.count() == 8 and tasks >= 3


def test_damage_is_noticed():
    whole = warc.record("1", "http://a/", b"some text", None, False, "2000-01-01T00:00:00Z")
    (member,) = warc.members(io.BytesIO(whole))
    assert member == gzip.decompress(whole) and warc.parse(member)[5]
    assert not warc.parse(member.replace(b"some text", b"same text"))[5]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(whole[:-20])))
