"""WARC files: exact round trips, and what is recovered from damaged files."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import numpy as np
import pytest

from lakekit.llm import web_archive

PAGES = [
    (5, "http://a.test/", "<p>same</p>"), (3, "http://b.test/x\r\ny", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://c.test/", "é🙂\r\n\r\nWARC/1.1\r\n"),
    (2, "", None), (4, "u", ""), (None, "n", "alone"), (None, "n", "<p>same</p>"), (6, "long", "text " * 100_000), (7, "z", "\x00\x1f"),
]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_BYTES", 1500)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, record_type string").repartition(2)
    found = web_archive.archive_pages(pages, f"file://{tmp_path}/pages").collect()
    assert len(found) == len(PAGES)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        same = [i for i, _, h in PAGES if (h or "").encode() == data and i is not None]
        first = min(same, default=None)
        refers = None if first == page_id else first
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert web_archive.archive_pages(pages.limit(0), f"{tmp_path}/none").count() == 0


def records(n):
    return [web_archive.record({"WARC-Type": "response", "Page-ID": str(i)}, b"block %d " % i * 50) for i in range(n)]


def read(data):
    found = list(web_archive.read_records(io.BytesIO(data)))
    return [r[2]["page-id"] for r in found if r[2] is not None], [(r[0], r[1]) for r in found if r[2] is None]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_records(packed):
    """Corrupts, cuts and inserts bytes on purpose."""
    parts = records(6) if packed else [gzip.decompress(r) for r in records(6)]
    whole = b"".join(parts)
    assert read(whole) == (list("012345"), [])
    at = len(parts[0]) + len(parts[1])
    broken = bytearray(whole)
    broken[at + len(parts[2]) // 2] ^= 0xFF
    assert read(bytes(broken)) == (list("01345"), [(at, len(parts[2]))])
    junk = b"\x1f\x8b\x08 WARC/1.1 junk" * 20
    assert read(parts[0] + junk + b"".join(parts[1:])) == (list("012345"), [(len(parts[0]), len(junk))])
    # A compressed record is complete before its member's last bytes, which are reported missing all the same.
    assert read(whole[:-5]) == (list("012345" if packed else "01234"), [(len(whole) - len(parts[5]), len(parts[5]) - 5)])
    assert read(whole[7:]) == (list("12345"), [(0, len(parts[0]) - 7)])
    assert read(b"") == ([], []) and read(b"no archive") == ([], [(0, 10)])


def test_gaps_are_reported_with_their_file(spark, tmp_path):
    parts = records(3)
    (tmp_path / "a.warc.gz").write_bytes(parts[0] + b"made-up junk" + parts[1])
    (tmp_path / "b.warc.gz").write_bytes(parts[2])
    files = spark.createDataFrame([(f"{tmp_path}/{name}.warc.gz",) for name in "ab"], "file string")
    rows = web_archive.read_archives(files).collect()
    assert sorted(r["page_id"] for r in rows if r["gap_reason"] is None) == ["0", "1", "2"]
    assert [(r["file"][-9:], r["offset"], r["length"]) for r in rows if r["gap_reason"]] == [("a.warc.gz", len(parts[0]), 12)]


def member(n, damage=lambda data: data):
    """One compressed member of n records, damaged before it is packed."""
    return gzip.compress(damage(b"".join(gzip.decompress(r) for r in records(n))))


def test_records_beside_damage_within_a_member_are_recovered():
    """Corrupts and cuts bytes on purpose."""
    one, after = len(gzip.decompress(records(1)[0])), records(8)[7]

    def flip(data):
        return data[: 2 * one - 99] + b"#" + data[2 * one - 98 :]

    damaged = member(4, flip)
    assert read(damaged + after) == (list("0237"), [(0, len(damaged))])
    lost_start = member(4, lambda data: data[30:])
    assert read(lost_start + after) == (list("1237"), [(0, len(lost_start))])
    cut = member(4)[:-6]
    assert read(cut + after) == (list("01237"), [(0, len(cut))])
    assert read(member(4) + after) == (list("01237"), [])


def test_a_long_member_is_read_in_little_memory():
    block = np.random.default_rng(1).integers(0, 256, 300_000, np.uint8).tobytes()
    text = b"".join(gzip.decompress(web_archive.record({"WARC-Type": "response", "Page-ID": str(i)}, block)) for i in range(200))
    packed = gzip.compress(text, 1)
    del text
    tracemalloc.start()
    found = [r[2]["page-id"] for r in web_archive.read_records(io.BytesIO(packed[:-100_000])) if r[2] is not None]
    peak = tracemalloc.get_traced_memory()[1] - len(packed)
    tracemalloc.stop()
    assert found == [str(i) for i in range(199)]
    assert peak < 12_000_000
