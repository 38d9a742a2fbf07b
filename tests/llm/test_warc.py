"""Archives are read back whole, and damaged ones as far as they are whole. The damage is made for the tests."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs, warc

DATE = "2026-01-01T00:00:00Z"


def pages_by_brute_force(pages):
    last = {}
    for page, html in pages.items():
        last[html or ""] = max(last.get(html or "", page), page)
    out = {}
    for page, html in pages.items():
        raw, stored = (html or "").encode(), last[html or ""]
        name = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        out[page] = (len(raw), name, "response", None) if page == stored else (len(raw), name, "revisit", stored)
    return out


def test_pages_round_trip(spark, small_dir, tmp_path):
    pages = {r.page_id: r.html for r in jobs.read(spark, small_dir, "pages").collect()}
    pages |= {9000: None, 9001: "", 9002: pages[0], 9003: "x\r\n\r\nWARC/1.1\r\n\r\nnot a record", 9004: "é" * 100_000}
    df = spark.createDataFrame([(k, f"http://a/{k} b\r\nX: 1", v) for k, v in pages.items()], "page_id long, url string, html string")
    root = str(tmp_path / "tables")
    df.write.parquet(f"{root}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, root).collect()}
    assert got == pages_by_brute_force(pages) and got[9000][3] == 9001

    warc.write_archives(spark, df, str(tmp_path / "archives"))
    rows = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert not any(r.damage for r in rows)
    stored = {r.headers["warc-record-id"]: r.payload.decode() for r in rows if r.headers["warc-type"] == "response"}
    assert stored == {f"<urn:page:{k}>": pages[k] or "" for k, v in got.items() if v[2] == "response"}
    assert {r.headers["warc-target-uri"] for r in rows} >= {"http://a/0%20b%0D%0AX:%201"}


def test_archives_are_compressed_by_record(spark, tmp_path):
    # Made-up pages, one of them so large that its compressed record needs an end of its own.
    pages = {1: "<p>river stone</p>" * 1000, 2: "<p>green window</p>" * 1000, 3: "x" * (17 << 20)}
    df = spark.createDataFrame([(k, "http://a.example/", v) for k, v in pages.items()], "page_id long, url string, html string")
    warc.write_archives(spark, df, str(tmp_path / "archives"))
    files = [f.read_bytes() for f in (tmp_path / "archives").rglob("part-*")]
    assert sum(map(len, files)) < sum(map(len, pages.values())) // 20
    assert sum(gzip.decompress(f).count(b"WARC/1.1\r\n") for f in files) == 3
    rows = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert {r.headers["warc-record-id"]: r.payload.decode() for r in rows} == {f"<urn:page:{k}>": v for k, v in pages.items()}
    assert len({(r.archive, r.start) for r in rows}) == 3


@pytest.fixture
def records():
    return [warc.record("response", f"urn:page:{i}", DATE, f"http://a/{i}", f"<p>{i}</p>".encode() * 50) for i in range(5)]


def numbers(found):
    return [int(x.headers["warc-record-id"][10:-1]) for x in found if isinstance(x, warc.Record)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered(records, pack):
    parts = [pack(r) for r in records]
    starts = [sum(map(len, parts[:i])) for i in range(6)]
    whole = b"".join(parts)
    assert numbers(warc.salvage(whole)) == [0, 1, 2, 3, 4]
    changed = bytearray(whole)
    changed[starts[2] - 30] ^= 0xFF  # inside record 1
    found = list(warc.salvage(bytes(changed)))
    assert numbers(found) == [0, 2, 3, 4]
    assert [(g.start, g.end) for g in found if isinstance(g, warc.Gap)] == [(starts[1], starts[2])]
    missing = whole[:starts[1] + 20] + whole[starts[3]:]  # lost bytes
    assert numbers(warc.salvage(missing)) == [0, 3, 4]
    cut = list(warc.salvage(whole[:-10]))
    assert numbers(cut) == [0, 1, 2, 3] and cut[-1][:2] == (starts[4], len(whole) - 10)
    noise = list(warc.salvage(b"noise\n" + whole))
    assert numbers(noise) == [0, 1, 2, 3, 4] and noise[0][:2] == (0, 6)


@pytest.mark.parametrize("old, new, reason", [(b"Content-Length: ", b"Content-Length: x", "no content length"),
                                              (b"Content-Length: ", b"Content-Length: 9", "does not end"),
                                              (b"<p>3", b"<p>4", "digest differs"), (b"WARC/1.1", b"WARC/x.1", "no version line")])
def test_reasons(records, old, new, reason):
    data = b"".join(r.replace(old, new, 1) if i == 3 else r for i, r in enumerate(records))
    found = list(warc.salvage(data))
    assert numbers(found) == [0, 1, 2, 4] and reason in found[3].reason


def test_damaged_file_and_odd_rows(spark, tmp_path, records):
    (tmp_path / "a.warc").write_bytes(records[0] + b"\0" * 100 + records[1])
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [(r.damage is None, r.end - r.start) for r in rows] == [(True, len(records[0])), (False, 100), (True, len(records[1]))]
    odd = spark.createDataFrame([(None, None, None), (1, None, None), (1, "u", ""), (2, "u", "x")], "page_id long, url string, html string")
    odd = odd.selectExpr("*", "1 as key", "2 as digest", "3 as content", "4 as stored")
    warc.write_archives(spark, odd, str(tmp_path / "odd"))
    assert warc.read_archives(spark, str(tmp_path / "odd")).where("damage is null").count() == 4
    warc.write_archives(spark, odd.where(F.lit(False)), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_whole_records_of_a_damaged_member_stay():
    # Pages made up for the test; their random text does not compress well, so damage hits few of them.
    draw = random.Random(5)
    pages = [draw.randbytes(3000).hex().encode() for _ in range(60)]
    records = [warc.record("response", f"urn:page:{i}", "1970-01-01T00:00:00Z", "http://a.example/", x, None) for i, x in enumerate(pages)]
    packed, last = gzip.compress(b"".join(records)), gzip.compress(records[0])

    def payloads(data):
        return [x.payload for x in warc.salvage(data) if isinstance(x, warc.Record)]

    assert payloads(packed) == pages
    spoilt = records[7].replace(pages[7], pages[7][::-1])
    assert payloads(gzip.compress(b"".join([*records[:7], spoilt, *records[8:]])) + last) == [*pages[:7], *pages[8:], pages[0]]
    cut = payloads(packed[:len(packed) // 2])
    assert 25 < len(cut) < 31 and cut == pages[:len(cut)]
    assert payloads(packed[:-8] + bytes(8) + last) == [*pages, pages[0]]
    assert [type(x) for x in warc.salvage(packed[:len(packed) // 2])][-1] is warc.Gap
