"""Pages written to bundles and read back, the seek table, and single records."""

import hashlib

import zstandard

from webfold.llm import warc
from webfold.session import scratch_path

PAGES = "page_id long, url string, html string"


def pages(spark):
    # made-up pages
    big = "<p>" + "é" * 600 + "</p>"
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/ 3\n", big), (4, "http://a/4", None), (5, "u", ""),
            (6, "u", "small"), (7, "u", "small"), (8, "u", "x" * 3_000_000), (None, "u", big), (9, "u", "a\r\n\r\nb" * 300)]
    return rows, spark.createDataFrame(rows, PAGES)


def test_round_trip(spark):
    rows, table = pages(spark)
    index = warc.write_archive(table.repartition(3), scratch_path(spark, "warc-test"))
    got = {r["page_id"]: r for r in warc.read_archive(index).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        raw, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        again = page in (1, 2, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if again else ("response", None))
        assert (r["payload"] is None) if again else (bytes(r["payload"]) == raw)
    one = warc.read_archive(index.where("page_id = 6")).collect()
    assert [(r["page_id"], bytes(r["payload"])) for r in one] == [(6, b"small")]


def test_bundles_are_plain_zstandard_files(spark):
    rows, table = pages(spark)
    index = warc.write_archive(table.coalesce(1), scratch_path(spark, "warc-test"))
    (name,) = {r["bundle"] for r in index.collect()}
    reader = warc.BundleReader(name)
    assert len(reader.sizes) > 1
    with open(name.removeprefix("file://"), "rb") as packed:
        text = zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True).read()
    assert text == b"".join(reader.frame(k) for k in range(len(reader.sizes)))
    assert text.count(b"WARC/1.1\r\n") == len(rows)


def test_large_ids_survive(spark):
    for others in ([], [(None, "u", "y" * 2000)]):
        rows = [(2 ** 60 + 1, "u", "x" * 2000), (2 ** 60 + 3, "u", "x" * 2000), (2 ** 60 + 5, "u", "small"), *others]
        index = warc.write_archive(spark.createDataFrame(rows, PAGES).coalesce(1), scratch_path(spark, "warc-test"))
        got = {(r["page_id"], r["refers_to"]) for r in warc.read_archive(index).collect()}
        assert got == {(2 ** 60 + 1, 2 ** 60 + 3), (2 ** 60 + 3, None), (2 ** 60 + 5, None), *[(None, None) for _ in others]}


def test_no_pages(spark):
    _, table = pages(spark)
    assert warc.read_archive(warc.write_archive(table.where("false"), scratch_path(spark, "warc-test"))).count() == 0
