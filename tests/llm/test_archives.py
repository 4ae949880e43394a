"""Archives: exact round trip, revisits, foreign frames and damage."""

import hashlib
import os
import struct

import pytest
import zstandard

from chartpulse.llm import archives

PAGES = "page_id bigint, url string, html string, digest string, n int"


def made_up_pages() -> list[tuple]:
    """Invented pages: repeated, short, null and large ones, with line ends and separators inside."""
    texts = [f"<p>{i} éü \r\n\r\n P*M\x18\0\0\0\0 {'word ' * (i % 50)}</p>" for i in range(150)]
    texts += [texts[120]] * 40 + [None, "", "tiny", "tiny", "x" * 300_000]
    return [(i * 7 % 1009, None if i % 11 == 0 else f"https://a.test/{i}", t, "clash", 1) for i, t in enumerate(texts)]


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    folder = str(tmp_path / "new")
    dictionary = archives.train_dictionary(pages)
    assert dictionary
    archives.write_archives(archives.mark_revisits(pages, archive_bytes=100_000), folder, dictionary)
    assert len([f for f in os.listdir(folder) if f.startswith("part")]) > 2
    got = {int(r.page_id): r for r in archives.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    first: dict = {}
    for page_id, _, html, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    for page_id, url, html, *_ in rows:
        data, r = (html or "").encode(), got[page_id]
        refers = first[html or ""] if len(data) >= 100 and first[html or ""] != page_id else None
        assert (r.url, r.payload_bytes, r.digest) == (url, len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if refers is None else ("revisit", str(refers)))
        assert bytes(r.payload) == (data if refers is None else b"")


def test_archive_layout_and_damage():
    record = archives.encode_record("5", "https://a.test/", b"body", "00", None)
    # A dictionary that is itself compressed, as other writers store it.
    shared = zstandard.train_dictionary(4096, [b"some page text %d " % i * 9 for i in range(500)])
    packed = zstandard.ZstdCompressor().compress(shared.as_bytes())
    frame = zstandard.ZstdCompressor(dict_data=shared).compress(record)
    data = struct.pack("<II", archives.DICTIONARY_MAGIC, len(packed)) + packed + frame + frame
    assert list(archives.read_frames(data)) == [record, record]
    assert archives.decode_record(record)[:3] == ("5", "https://a.test/", b"body")
    with pytest.raises(ValueError):
        list(archives.read_frames(data[:-3]))
    with pytest.raises(ValueError):
        archives.decode_record(record.replace(b"body", b"bod"))
    with pytest.raises(ValueError):
        archives.decode_record(record.replace(b"WARC-Date", b"X-Date"))


def test_no_pages(spark, tmp_path):
    archives.write_archives(archives.mark_revisits(spark.createDataFrame([], PAGES)), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0
    assert os.listdir(tmp_path / "none")
