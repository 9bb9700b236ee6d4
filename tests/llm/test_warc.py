import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from crankline.llm import warc, warc_format
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 31, 12)


def make_page(page_id):
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in corpus.generate_text(0, 40).split()
    )
    return (
        page_id,
        f"https://example.org/{page_id}",
        f"<html><ul>{menu}</ul><p>{corpus.generate_text(page_id, 30)}</p></html>",
    )


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_and_revisit_records_reference_max_id(
    spark, tmp_path, min_revisit_bytes
):
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    payloads = [
        *corpus.EDGE_CASE_TEXTS,
        fake_boundary,
        fake_boundary,
        "éé",
        "éé",
        "a",
        corpus.generate_text(1, 500_000),
        fake_boundary,
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(payloads)]
    pages_df = corpus.add_colliding_columns(corpus.create_df(spark, rows, PAGES_SCHEMA))
    warc.write_archives(pages_df, str(tmp_path / "an archive"), NOON, min_revisit_bytes)
    records = sorted(
        warc.read_archives(
            warc.list_archives(spark, str(tmp_path / "an archive"))
        ).collect()
    )

    max_id_by_html = {html or "": n for n, _, html in rows}
    expected = []
    for n, url, html in rows:
        payload = (html or "").encode()
        is_revisit = (
            max_id_by_html[html or ""] != n and len(payload) >= min_revisit_bytes
        )
        type_fields = (
            ("revisit", max_id_by_html[html or ""], None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append((n, url, *type_fields, len(payload), digest(html or "")))
    assert [record[:7] for record in records] == expected


def test_edge_case_ids_and_urls_do_not_corrupt_headers(spark, tmp_path):
    rows = [
        (None, None, "same"),
        (1, "é b\r\nWARC-Type: x", "same"),
        (2, "u", "same"),
        (2, "u", "same"),
    ]
    records = warc.read_archives(
        warc.write_archives(
            corpus.create_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/a", NOON
        )
    ).collect()
    assert Counter(record[:4] for record in records) == {
        (None, "about:blank", "response", None): 1,
        (1, "%C3%A9%20b%0D%0AWARC-Type:%20x", "revisit", 2): 1,
        (2, "u", "response", None): 2,
    }


def test_record_is_readable_by_offset_using_embedded_dictionary(spark, tmp_path):
    pages_df = corpus.create_df(
        spark, [make_page(n) for n in range(400)], PAGES_SCHEMA
    ).coalesce(1)
    archives_df = warc.write_archives(pages_df, f"{tmp_path}/a", NOON)
    (archive_path,) = (tmp_path / "a").iterdir()
    archive_data = archive_path.read_bytes()
    offset = warc.read_archives(archives_df).filter("page_id = 77").first().offset
    magic, size = struct.unpack_from("<II", archive_data)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive_data[8 : 8 + size])
    )
    record = (
        zstandard.ZstdDecompressor(dict_data=dictionary)
        .decompressobj()
        .decompress(archive_data[offset:])
    )
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(archive_data[offset:]).dict_id
        == dictionary.dict_id()
        != 0
    )
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(f"{make_page(77)[2]}\r\n\r\n".encode())
    assert (
        archives_df.first().file_bytes
        == len(archive_data)
        < 0.6 * 400 * len(zstandard.compress(record))
    )

    for corrupted_data in (
        archive_data[:-3],
        archive_data[: offset + 30] + b"broken" + archive_data[offset + 36 :],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.read_records(io.BytesIO(corrupted_data)))


def test_archives_roll_over_at_size_limit_without_data_loss(spark, tmp_path):
    pages_df = corpus.create_df(spark, [make_page(n) for n in range(200)], PAGES_SCHEMA)
    config = warc.ArchiveConfig(archive_bytes=8_000)
    archives_df = warc.write_archives(pages_df, f"{tmp_path}/a", NOON, layout=config)
    assert (
        archives_df.count() > 4
        and archives_df.agg(F.max("file_bytes")).first()[0] < 9_000
    )
    assert sorted(
        record.page_id for record in warc.read_archives(archives_df).collect()
    ) == list(range(200))
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, f"{tmp_path}/a", NOON)


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path, monkeypatch):
    pages_df = corpus.create_df(spark, [make_page(n) for n in range(30)], PAGES_SCHEMA)
    batches = warc._with_originals(pages_df, 0).toArrow().to_batches(10)

    def yield_batches_then_fail():
        yield from batches[:2]
        raise OSError("lost")

    monkeypatch.setattr(
        TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda: 0})
    )
    write_args = (
        str(tmp_path),
        "2024-01-31T12:00:00Z",
        warc.ArchiveConfig(training_bytes=5_000),
    )
    with pytest.raises(OSError, match="lost"):
        list(warc._write_partition(*write_args, yield_batches_then_fail()))
    assert warc.list_archives(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        list(warc._write_partition(*write_args, iter(batches)))
    assert warc.read_archives(warc.list_archives(spark, str(tmp_path))).count() == 30


def test_payload_digest_mismatch_raises(spark, tmp_path):
    headers = {"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{digest('sent')}"}
    record = warc_format.format_record(headers, b"HTTP/1.1 200 OK\r\n\r\nchanged")
    (tmp_path / "plain.warc.zst").write_bytes(zstandard.compress(record))
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(
        corpus.create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/a", NOON
    )
    assert archives_df.collect() == warc.read_archives(archives_df).collect() == []
