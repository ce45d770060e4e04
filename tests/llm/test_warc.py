"""Archives read back in splits of any size, with payloads that look like records."""

import hashlib
import os
import random

import pytest

from eventide.llm import warc

PAGES = "page_id bigint, url string, html string, number int, value string"


def made_up_pages(seed):
    """Pages with odd payloads: empty, repeated, very long, and with made-up records inside."""
    r = random.Random(seed)
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:row:{}>\r\nContent-Length: {}\r\n\r\n"
    odd = [None, "", "WARC/1.1\r\n", "\r\n" * 40, "\nWARC/1." * 30, "ä" * 60, "ä" * 49 + "b", "x" * 99, "x" * 100, "\r\n\r\nWARC/1.0\r\n\r\n",
           "y" * 40_000, *(p + inner.format(900 + i, n) + q for i, (p, n, q) in enumerate(
               [("", 0, "\r\n\r\n"), ("\r\n", 5, "aaaaa\r\n\r\n" * 9), ("text\n", 10**9, "z" * 200), ("\n", 12, inner.format(7, 3) * 4)]))]
    texts = odd + ["".join(r.choices("ab\r\n WARC/1.", k=r.randrange(400))) for _ in range(60)]
    rows = [(i, f"http://e.org/{i}\nWARC/1.1" if i % 5 else None, r.choice(texts), 1, "clash") for i in range(300)] + [(None, "u", "n" * 200, 1, "")]
    r.shuffle(rows)
    return rows + [rows[0]]


def expected(rows):
    first = {}
    for i, _, text, *_ in rows:
        text = text or ""
        if len(text.encode()) >= 100:
            first[text] = min(first.get(text, (True, 0)), (i is None, i or 0))
    out = []
    for i, _, text, *_ in rows:
        text = text or ""
        again = text in first and first[text] != (i is None, i or 0)
        out.append((i, len(text.encode()), hashlib.sha256(text.encode()).hexdigest(), "revisit" if again else "response", first[text][1] if again else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("split", [3_000, 10_000_000])
def test_pages_come_back(spark, tables, split):
    rows = made_up_pages(split)
    folder = tables(pages=spark.createDataFrame(rows, PAGES))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = warc.page_records(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_payloads_and_fields(spark, tmp_path):
    rows = [(1, "http://e.org/a b", "\nWARC/1.1\r\n\r\nx", 1, ""), (2, None, None, 1, "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    one, two = found["<urn:row:1>"], found["<urn:row:2>"]
    assert (one["payload"], one["target_uri"], one["intact"]) == (rows[0][2], rows[0][1], True)
    assert (two["payload"], two["target_uri"], two["payload_bytes"]) == ("", None, 0)


def test_empty_table_and_foreign_archive(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
    # Made up: another tool's archive with records that aren't HTTP, the last of them cut short.
    os.makedirs(tmp_path / "b")
    parts = [("warcinfo", b"a: b\r\n", 6), ("resource", b"WARC/1.1\r\nWARC-Type: fake\r\nContent-Length: 0\r\n\r\n\r\n\r\n", None), ("metadata", b"cut", 90)]
    with open(tmp_path / "b" / "x.warc", "wb") as f:
        for kind, body, size in parts:
            f.write(b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (kind.encode(), len(body) if size is None else size, body))
    found = {r["record_type"]: r for r in warc.read_archives(spark, str(tmp_path / "b")).collect()}
    assert {k: r["intact"] for k, r in found.items()} == {"warcinfo": True, "resource": True, "metadata": False}
    assert found["resource"]["payload"].encode() == parts[1][1]
