import gzip
import hashlib
import io
import os

import pytest

from docflat.llm.web_archives import (
    normalise_archives,
    normalise_stream,
    page_archives,
    page_record,
    read_archives,
    write_archives,
)

SCHEMA = "page_id long, url string, html string, archive string"


def expected(pages):
    """Brute force: page → (payload bytes, digest, type, first page)."""
    first = {}
    for page, _, html, _ in sorted(pages):
        first.setdefault(html or "", page)
    found = []
    for page, _, html, _ in pages:
        data = (html or "").encode()
        other = first[html or ""] if len(data) >= 100 and first[html or ""] != page else None
        found.append((page, len(data), hashlib.sha256(data).hexdigest(),
                      "response" if other is None else "revisit", other))
    return sorted(found)


def test_round_trip_of_odd_pages(spark, scratch):
    # Invented pages: null and empty html, short and long copies, a long text, odd urls.
    long = "<p>ä€\r\n\r\nWARC/1.1</p>" * 120_000
    pages = [(1, "http://a.example/", "x" * 99, "a"), (2, None, "x" * 99, "a"), (3, "http://b.example/ö \r\nX: y", "y" * 100, None),
             (4, "", "y" * 100, "a"), (5, "u", None, "a"), (6, "u", "", "a"), (7, "u", long, "a"), (-8, "u", long, "a"),
             (9, "u", "é" * 50, "a"), (10, "u", "é" * 50, "a"), (11, "u", " \x85\x00", "a")]
    df = spark.createDataFrame(pages, SCHEMA).repartition(3)
    write_archives(df, f"{scratch}/one")
    normalise_archives(spark, f"{scratch}/one", f"{scratch}/two")
    rows = read_archives(spark, f"{scratch}/two").collect()
    assert sorted(r[:1] + r[2:6] for r in map(tuple, rows)) == expected(pages)
    html = {page: (text or "").encode() for page, _, text, _ in pages}
    assert all(r.payload == html[r.page_id] for r in rows if r.record_type == "response")
    assert all(r.payload is None for r in rows if r.record_type == "revisit")
    urls = {r.page_id: r.url for r in rows}
    assert urls[1] == "http://a.example/" and urls[2] is None and urls[3] == "http://b.example/ö%20%0D%0AX:%20y"


def test_repeated_rows_null_ids_and_empty_table(spark, scratch):
    rows = [(1, "u", "z" * 200, "a"), (1, "u", "z" * 200, "a"), (None, "u", "z" * 200, "a"), (None, "u", None, "a")]
    for name, part in (("some", rows), ("none", [])):
        write_archives(spark.createDataFrame(part, SCHEMA), f"{scratch}/{name}")
        normalise_archives(spark, f"{scratch}/{name}", f"{scratch}/{name}-2")
    found = read_archives(spark, f"{scratch}/some-2").select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "response", None), (1, "response", None),
                                                  (None, "response", None), (None, "revisit", 1)]
    assert read_archives(spark, f"{scratch}/none-2").collect() == []


def test_every_record_becomes_a_member_of_its_own():
    records = [page_record(i, "u", b"p" * i * 1000, "0" * 64, None, "2024-01-01T00:00:00Z") for i in range(50)]
    whole = gzip.compress(b"".join(records))
    cut = gzip.compress(b"".join(records[:20])) + gzip.compress(b"".join(records[20:]))
    for archive in (whole, cut):
        out = io.BytesIO()
        index = list(normalise_stream(io.BytesIO(archive), out))
        data = out.getvalue()
        assert [gzip.decompress(data[at:at + n]) for at, n in index] == records
        assert sum(n for _, n in index) == len(data)
    with pytest.raises(EOFError):
        list(normalise_stream(io.BytesIO(whole[:len(whole) // 2]), io.BytesIO()))


def test_pages_of_the_test_tables(spark, data_root):
    for tables in ("sf0.01", "odd"):
        base = os.path.join(data_root, tables)
        pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html").collect()
        assert sorted(map(tuple, page_archives(spark, base).collect())) == expected([(*p, None) for p in pages])
