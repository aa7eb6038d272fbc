"""Archives read back row for row, by this library and by a plain Zstandard reader."""

import hashlib
import io

import zstandard

from taxilake.llm.web_archive import look_up, read_archives, read_pages, write_archives

LONG = "<p>équal page\r\n\r\n</p>" * 20


def test_round_trip(spark, scratch_dir):
    pages = [(9, "http://a/", LONG), (4, "http://b/ x\n", LONG), (7, None, LONG), (1, "u", None), (2, "u", None), (3, "u", "")]
    pages += [(5, "u", "x" * 99), (6, "u", "x" * 99), (-8, "u", "y" * 100), (8, "u", "y" * 100), (8, "u", "y" * 100)]
    pages += [(10, "u", "big " * 100_000)] + [(i, "u", f"page {i} " * 50) for i in range(20, 60)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    index = write_archives(table, f"{scratch_dir}/web", frame_bytes=2000)
    rows = read_archives(index, f"{scratch_dir}/web").collect()
    first = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        if len((html or "").encode()) >= 100:
            first.setdefault(html, page)
    expected = []
    for page, _, html in pages:
        body = (html or "").encode()
        before = first.get(html, page)
        kind = ("response", None) if before == page else ("revisit", before)
        expected.append((page, len(body), hashlib.sha256(body).hexdigest(), *kind))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    bodies = {p: (h or "").encode() for p, _, h in pages}
    assert all(bytes(r.payload) == bodies[r.page_id] for r in rows if r.record_type == "response")

    single = read_pages(index.where("page_id in (10, 33)"), f"{scratch_dir}/web").collect()
    assert {r.page_id: bytes(r.payload) for r in single} == {10: bodies[10], 33: bodies[33]}

    whole = b""
    for path in (scratch_dir / "web").glob("*.zst"):
        with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(path.read_bytes()), read_across_frames=True) as reader:
            whole += reader.read()
    assert whole.count(b"WARC/1.1\r\n") == len(pages)


def test_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, f"{scratch_dir}/web"), f"{scratch_dir}/web").count() == 0


def test_pages_without_an_id_are_stored_whole(spark, scratch_dir):
    pages = spark.createDataFrame([(None, None, LONG), (None, "u", LONG), (3, "u", LONG), (4, "u", LONG)], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, f"{scratch_dir}/web"), f"{scratch_dir}/web").collect()
    assert sorted(((r.page_id, r.refers_to) for r in rows), key=str) == [(3, None), (4, 3), (None, None), (None, None)]


def test_single_pages_come_back_exactly(spark, scratch_dir):
    pages = [(1, "http://a/ b%20c\r\n", LONG), (2, None, LONG), (3, "", None), (4, "é", ""), (5, "u", " \r\n\r\n x\t"), (6, "u", "not wanted")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_archives(table, f"{scratch_dir}/web", frame_bytes=1, revisits=False)
    assert index.select("archive", "frame_start").distinct().count() == len(pages)
    wanted = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, 99)], "page_id long")
    found = {tuple(r) for r in look_up(wanted, index, f"{scratch_dir}/web").collect()}
    assert found == {(p, True, url, html) for p, url, html in pages[:5]} | {(99, False, None, None)}
    assert look_up(wanted.limit(0), index, f"{scratch_dir}/web").count() == 0
