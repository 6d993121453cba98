"""Web archives come back as they were written."""

import hashlib

from pyspark.sql import functions as F

from tessera.llm import warc
from tessera.session import new_work_path


def test_archive_round_trip(spark):
    page = "<html>é\r\n\r\nWARC/1.1\r\n" + "x" * 2000
    rows = [(1, "http://a/1", page), (2, "http://a/2", page), (7, None, page), (3, "http://a b", None), (4, "u", ""),
            (5, "u", "small"), (6, "u", "small"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_work_path(spark, "archive-test")
    index = warc.write_archives(pages, folder)
    got = {r["id"]: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for number, _, html in rows:
        payload, record = (html or "").encode(), got[number]
        assert record["payload_digest"] == hashlib.sha1(payload).hexdigest() and record["payload_bytes"] == len(payload)
        revisit = number in (1, 2)
        assert record["record_type"] == ("revisit" if revisit else "response")
        assert record["refers_to"] == (7 if revisit else None)
        assert record["payload"] == (None if revisit else payload)
    chosen = warc.read_records(index.where(F.col("id") == 5), folder).collect()
    assert [bytes(r["payload"]) for r in chosen] == [b"small"]
    assert warc.read_records(warc.write_archives(pages.limit(0), new_work_path(spark, "none")), folder).count() == 0
