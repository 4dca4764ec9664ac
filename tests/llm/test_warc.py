import base64
import gzip
import hashlib
import io

import pytest

from jobtrace.llm import warc


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_survive_the_round_trip(spark, scratch):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "same", 5: "same", 6: "x" * 700_000, 7: "same", 9: "\r\n\r\nWARC/1.1"}
    rows = [(i, None if i == 1 else f"http://a.example/{i} é\n", h, "clash") for i, h in html.items()] + [(4, "http://again.example/", "same", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset string")
    found = warc.read_archives(warc.write_archives(pages, scratch)).collect()
    assert len(found) == len(rows) and all(r.intact and r.problem is None for r in found)
    for r in found:
        i = int(r.record_id.rpartition(":")[2])
        data = (html[i] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), sha1(data))
        first = {3: 2, 5: 4, 7: 4}.get(i)
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, scratch)).count() == 0


def test_payload_digest_and_framing_are_verified():
    good = warc.record("urn:page:1", "http://a.example/", b"payload", sha1(b"payload"))
    wrong = warc.record("urn:page:2", "http://a.example/", b"payload", sha1(b"other"))
    records = list(warc.read_records(io.BytesIO(good + wrong + good), keep_payload=True))
    assert [r["intact"] for r in records] == [True, False, True]
    assert records[0]["payload"] == b"payload" and records[2]["offset"] == len(good + wrong)
    longer = gzip.compress(gzip.decompress(good).replace(b"payload\r\n\r\n", b"payload more\r\n\r\n"))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(longer))] == [False]


@pytest.mark.parametrize("data", [b"no gzip", gzip.compress(b"no record\r\n\r\n"), warc.record("u", "v", b"x" * 99, "")[:-9], gzip.compress(b"WARC/1.1\r\nA: b\r\n\r\n")])
def test_damage_is_named(data):
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(data)))
