import re
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from shiftbill.llm.warc import read_index, read_records, write_archive
from tests.llm.corpus import frame, generate_words

PAGE_COLUMNS = ("page_id", "url", "html")
# Synthetic pages. One payload mimics a WARC record and one URL attempts header injection; the reader must handle both.
PAGES = [
    *(
        (i, f"http://example.org/{i}", " ".join(generate_words(i % 30, 80)))
        for i in range(100, 160)
    ),
    (3, "http://example.org/é x\r\nWARC-Type: revisit", "é" * 50),
    (2, None, "é" * 50),
    (4, "", "x" * 99),
    (5, "http://example.org/", "x" * 99),
    (6, "http://example.org/", None),
    (7, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (8, "http://example.org/", "long " * 400_000),
    (9, "http://example.org/", "twice " * 30),
    (9, "http://example.org/", "twice " * 30),
    (None, "http://example.org/", "é" * 50),
]
DUPLICATE_TO_ORIGINAL_ID = {3: 2} | {i: i - 30 for i in range(130, 160)}


def write(spark, archive_dir, pages=PAGES):
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    write_archive(
        frame(spark, pages, PAGE_COLUMNS),
        str(archive_dir),
        captured_at,
        frame_bytes=3000,
        bundle_bytes=4000,
    )
    return archive_dir


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("archive"))


def records(spark, archive_dir, predicate="true"):
    return read_records(
        read_index(spark, str(archive_dir)).filter(predicate), str(archive_dir)
    ).collect()


def test_pages_round_trip_and_duplicates_refer_to_the_original(spark, archive):
    archived_records = records(spark, archive)
    by_id = {record.record_id: record for record in archived_records}
    payloads = [
        (record.page_id, bytes(by_id[record.refers_to or record.record_id].payload))
        for record in archived_records
    ]
    assert Counter(payloads) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = [
        record for record in archived_records if record.record_type == "revisit"
    ]
    assert {
        record.page_id: by_id[record.refers_to].page_id for record in revisits
    } == DUPLICATE_TO_ORIGINAL_ID
    assert not any(record.payload for record in revisits)
    urls = {record.page_id: record.url for record in archived_records}
    assert urls[2] == urls[4] == "about:blank"
    assert urls[3] == "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"


def test_standard_zstd_decoder_reads_bundle_as_warc(archive):
    bundles = list(archive.glob("*.warc.zst"))
    record_count = 0
    assert len(bundles) > 3
    for bundle in bundles:
        assert bundle.read_bytes()[-4:] == bytes.fromhex("b1ea928f")
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while decompressed:
            header, rest = decompressed.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"\r\nWARC-Date: 2024-01-02T00:00:00Z\r\n" in header
            )
            decompressed = rest[
                int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4 :
            ]
            record_count = record_count + 1
    assert record_count == len(PAGES)


def test_corrupt_frame_raises_only_when_reading_its_own_records(spark, tmp_path):
    index = read_index(spark, str(write(spark, tmp_path)))
    entry = index.filter("frame > 0 AND offset > 0 AND page_id > 9").first()
    content = bytearray((tmp_path / entry.bundle).read_bytes())
    content[40] ^= 0xFF  # Deliberately corrupt the bundle's first frame.
    (tmp_path / entry.bundle).write_bytes(content)
    (record,) = records(spark, tmp_path, f"record_id = '{entry.record_id}'")
    assert record.page_id == entry.page_id
    with pytest.raises(PythonException, match="ZstdError"):
        records(spark, tmp_path, f"bundle = '{entry.bundle}' AND frame = 0")


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, archive, PAGES[:1])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert records(spark, write(spark, tmp_path, [])) == []
    assert not list(tmp_path.glob("*.warc.zst"))
