import glob
import random

import zstandard

from switchboard.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string"


def rows_of(pages, path, **options):
    warc.write_archives(pages, path, **options)
    return sorted(warc.read_archives(pages.sparkSession, path).collect(), key=lambda r: (r.page_id, r.record_type))


def test_pages_come_back_whole(spark, tmp_path):
    draw = random.Random(1)
    html = lambda: "<html>" + " ".join(draw.choices(["<p>", "word", "é", "\r\n\r\n", "P*M\x18", "\u0000"], k=200))
    pages = [(i, f"http://example.org/{i}", html(), "x") for i in range(60)]
    pages += [(100, None, None, "x"), (101, "http://example.org/with blank\r\nEvil: 1", "", "x"), (102, "u", pages[3][2], "x"),
              (103, "u", pages[3][2], "x"), (1 << 60, "u", "é" * 100_000, "x"), (None, "u", "no id", "x")]
    rows = rows_of(spark.createDataFrame(pages, SCHEMA), f"{tmp_path}/out")
    texts = {i: (t or "").encode() for i, _, t, _ in pages if i is not None}
    assert [r.page_id for r in rows] == sorted(texts)
    for r in rows:
        assert r.payload_bytes == len(texts[r.page_id]) and r.payload_digest == warc.payload_digest(texts[r.page_id])
        assert r.payload == (texts[r.page_id] if r.record_type == "response" else None)
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {3: 103, 102: 103, 100: 101}


def test_files_are_zstandard_frames_behind_their_dictionary(spark, tmp_path):
    pages = spark.range(300).selectExpr("id as page_id", "'http://example.org' as url", "repeat(concat('<p>text ', id), 30) as html")
    warc.write_archives(pages, f"{tmp_path}/out")
    for name in glob.glob(f"{tmp_path}/out/part-*"):
        data = open(name, "rb").read()
        assert data[:4] == warc.DICTIONARY_MAGIC
        size = int.from_bytes(data[4:8], "little")
        shared = zstandard.ZstdCompressionDict(data[8:8 + size])
        plain = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data[8 + size:], read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n") and plain.count(b"WARC-Type: response") == plain.count(b"\r\nWARC-Date: ")


def test_small_payloads_are_never_revisits_and_empty_tables_work(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], SCHEMA)
    rows = rows_of(pages, f"{tmp_path}/a", least=3)
    assert [r.record_type for r in rows] == ["response", "response", "response", "revisit", "response"]
    assert [r.refers_to for r in rows_of(pages, f"{tmp_path}/b")] == [2, None, None, 4, None]
    assert rows_of(pages.where("false"), f"{tmp_path}/c") == []
