"""WARC bundles: exact round trips, revisits, and reads of single records."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard

from starling.llm.warc import read_records, write_archive


@pytest.fixture
def pages(spark):
    """Made-up pages with copies, nulls and a text longer than a frame."""
    long = "<p>é</p>" * 300_000
    body = "<html>" + "same " * 300
    rows = [(i, f"http://a.example/{i}", body) for i in range(5)]
    rows += [(10, None, None), (11, "http://b.example/\r\nX: y", ""), (12, "u", "short"), (13, "u", "short")]
    rows += [(20, "u", long), (21, "u", long + "."), (None, "u", "WARC/1.1\r\n\r\n" * 200), (4, "u", body)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest")


def test_round_trip(pages, tmp_out):
    index = write_archive(pages, tmp_out)
    got = sorted(read_records(index).collect(), key=lambda r: (r["record_id"], str(r["url"])))
    source = sorted(pages.collect(), key=lambda r: ("none" if r["page_id"] is None else str(r["page_id"]), str(r["url"])))
    assert len(got) == len(source)
    for r, p in zip(got, source):
        html = (p["html"] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha1(html).hexdigest())
        copy = p["page_id"] in (0, 1, 2, 3)
        assert r["record_type"] == ("revisit" if copy else "response")
        assert r["refers_to"] == ("4" if copy else None)
        assert r["payload"] == (None if copy else html)


def test_any_selection_and_plain_tools_can_read(pages, tmp_out):
    index = write_archive(pages, tmp_out)
    assert [r["payload"] for r in read_records(index.where("record_id = '12'")).collect()] == [b"short"]
    path = index.first()["path"].removeprefix("file:")
    with open(path, "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n") and plain.endswith(b"\r\n\r\n")


def test_empty(pages, tmp_out):
    assert read_records(write_archive(pages.where("false"), tmp_out)).count() == 0


def test_unknown_storage_is_an_error_at_once(pages):
    with pytest.raises(ValueError, match="cannot be kept"):
        write_archive(pages, "nowhere://bucket/folder")
