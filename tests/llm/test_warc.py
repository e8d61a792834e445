"""Round-trip tests for WARC archives. All corrupt records are synthetic."""

import base64
import hashlib
import io
import random
import struct
import tracemalloc

import pytest
import zstandard

from coldaisle.llm import queries, warc, warc_format
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

PAGE_COLUMNS = {"page_id": "int64", "url": "string", "html": "string"}
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-04-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
VALID_RECORD = warc_format.format_record(HEADERS, b"body")
HTML = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "a\r\n\r\nWARC/1.1\r\n\r\n",
    *map(prose, range(400)),
]
PAGES = [
    (n, f"http://a.example/é\r\n{n}" if n % 7 else None, html)
    for n, html in enumerate(HTML)
]
PAGES += [PAGES[4], PAGES[14], (None, "http://example.org/", "One")]


def build_expected_index(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            n
            for n, _, other_html in pages
            if (other_html or "") == (html or "") and n is not None
        )
        is_revisit = (
            page_id not in (original_id, None) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


def read(*frames):
    return list(
        warc_format.read_archive(io.BytesIO(b"".join(frames)), max_record_bytes=1 << 20)
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "new archives"
    warc.write_archives(table(spark, PAGE_COLUMNS, PAGES), str(archive_dir))
    return archive_dir


@pytest.mark.parametrize("max_loaded_bytes", [0, 1 << 30], ids=["streamed", "loaded"])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, archives, max_loaded_bytes
):
    records_df = warc.read_archives(
        spark, str(archives), max_loaded_bytes=max_loaded_bytes
    )
    index_df = warc.resolve_revisits(records_df).drop("url", "archive", "offset")
    assert_same_rows(index_df, list(build_expected_index(PAGES)))
    expected_payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    responses = to_tuples(
        records_df.filter("record_type = 'response'").select("page_id", "payload")
    )
    assert all(payload == expected_payloads[page_id] for page_id, payload in responses)


def test_standard_decoder_reads_single_record_with_embedded_dictionary(spark, archives):
    record = warc.read_archives(spark, str(archives)).filter("page_id = 300").first()
    archive_bytes = (archives / record.archive.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack("<II", archive_bytes[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive_bytes[8 : 8 + size])
    )
    frame = archive_bytes[record.offset :]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert magic == 0x184D2A5D and decompressed.endswith(
        f"{HTML[300]}\r\n\r\n".encode()
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frame)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = PAGES[:20]
    archive_dir = str(tmp_path / "new")
    warc.write_archives(
        table(spark, PAGE_COLUMNS, pages), archive_dir, min_revisit_bytes=6
    )
    index_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    assert_same_rows(
        index_df.drop("url", "archive", "offset"), list(build_expected_index(pages, 6))
    )


@pytest.mark.parametrize(
    ("record", "error"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD.replace(b"Length: 4", b"Length: 3"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 4", b"Length: 40"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 4", b"Length: -4"), "malformed content-length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "missing header warc-date"),
        (
            VALID_RECORD.replace(b"WARC-Target", b"Target"),
            "missing header warc-target-uri",
        ),
        (VALID_RECORD.replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (VALID_RECORD.replace(b"2025-04", b"2025-13"), "malformed warc-date"),
        (VALID_RECORD.replace(b"WARC-Date", b"warc-type"), "repeated header"),
        (
            warc_format.format_record(
                HEADERS | {"WARC-Payload-Digest": "sha1:AA"}, b""
            ),
            "digest",
        ),
        (warc_format.format_record(HEADERS, bytes(2 << 20)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_without_affecting_adjacent_records(record, error):
    before, corrupt, after = read(
        *map(zstandard.compress, (VALID_RECORD, record, VALID_RECORD))
    )
    assert before.payload == after.payload == b"body" and error in corrupt.error


def test_corrupt_frames_are_reported():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    bad_checksum_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert [bool(record.error) for record in read(bad_checksum_frame, frame)] == [
        True,
        False,
    ]
    assert "truncated" in read(frame, frame[:-9])[1].error
    assert "not a Zstandard frame" in read(frame, b"junk", frame)[-1].error


def test_oversized_and_skippable_frames_are_skipped_in_bounded_memory():
    size = warc_format.MAX_DICTIONARY_BYTES + 1
    valid_frame = zstandard.compress(VALID_RECORD)
    skippable_frame = struct.pack("<II", 0x184D2A5E, size) + bytes(size)
    oversized_frame = zstandard.compress(random.Random(0).randbytes(size))
    stream = io.BytesIO(
        skippable_frame
        + valid_frame
        + oversized_frame
        + valid_frame
        + skippable_frame[:-1]
    )
    tracemalloc.start()
    before, oversized, after, truncated = warc_format.read_archive(
        stream, max_record_bytes=1 << 20
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert before.payload == after.payload == b"body" and peak_bytes < 4 << 20
    assert "more than" in oversized.error and "truncated" in truncated.error


def test_reads_uncompressed_dictionary_unsized_frame_and_folded_header():
    samples = [
        warc_format.format_record(HEADERS, prose(seed).encode()) for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(4096, samples)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    record = warc_format.format_record(HEADERS | {"Note": "a|b"}, bytes(500_000))
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    [parsed] = read(
        dictionary_frame, compressor.compress(record.replace(b"|", b"\r\n\t"))
    )
    assert parsed.payload == bytes(500_000) and parsed.headers["note"] == "a b"


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((2 * zstandard.compress(VALID_RECORD))[:-3])
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()
    records = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [record.error is None for record in records] == [True, False]


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    empty_df = table(spark, PAGE_COLUMNS, [])
    archive_dir = str(tmp_path / "new")
    warc.write_archives(empty_df, archive_dir)
    assert warc.resolve_revisits(warc.read_archives(spark, archive_dir)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(empty_df, archive_dir)


def test_archived_pages_query_indexes_every_page(spark, sample_dir):
    pages = to_tuples(queries.read_table(spark, sample_dir, "pages"))
    index_df = queries.archived_pages(spark, sample_dir).drop("url")
    assert_same_rows(index_df, list(build_expected_index(pages)))
