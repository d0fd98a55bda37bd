"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory of ``.warc.zst`` bundles and a Parquet ``index`` that maps each record ID to its
bundle, frame and offset within the frame. Any Zstandard decoder can decompress a bundle into a plain WARC file.
With the index, reading a record requires decompressing only one frame.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import columns
from shiftbill.llm.repeats import find_later_occurrences
from shiftbill.llm.seekable import FrameReader, FrameWriter
from shiftbill.llm.texts import split_batches
from shiftbill.session import get_cpu_partition_count
from shiftbill.sources.files import open_file, replacing
from shiftbill.sources.paths import to_absolute_path

# Standard WARC profile for revisit records with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
NO_URL = "about:blank"

_DOUBLE_CRLF = b"\r\n\r\n"
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_record(page: dict, warc_date: str) -> bytes:
    payload = page["text"]
    is_revisit = page["original_id"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _DOUBLE_CRLF + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            rb"[^!-~]+", lambda match: quote(match[0]).encode(), page["url"]
        ).decode()
        or NO_URL,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _DOUBLE_CRLF.join(["\r\n".join(lines).encode(), block, b""])


def _parse_record(record: bytes, record_id: str) -> dict:
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    if version != "WARC/1.1" or fields.get("WARC-Record-ID") != record_id:
        raise ValueError(f"the index does not point at record {record_id}")
    length = int(fields["Content-Length"])
    if body[length:] != _DOUBLE_CRLF:
        raise ValueError(f"record {record_id} is not as long as it says")
    return {
        "record_id": record_id,
        "page_id": int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": body[:length].partition(_DOUBLE_CRLF)[2],
    }


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload as ``text``, its ``digest`` and, for duplicates, the ``original_id`` it refers to."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(coalesce(url, '')) AS url",
        "binary(coalesce(html, '')) AS text",
    ).withColumns(columns(digest="sha2(text, 256)"))
    eligible = payloads.where(
        f"page_id IS NOT NULL AND length(text) >= {min_revisit_bytes}"
    )
    duplicates = find_later_occurrences(
        materialize_as_table(eligible.select("page_id", "digest"), "payload-digests"),
        "digest",
        ["page_id"],
    )
    revisits = materialize_as_table(
        duplicates.selectExpr(
            "page_id", "digest", "earliest.page_id AS original_id"
        ).distinct(),
        "revisits",
    )
    return payloads.join(revisits, ["page_id", "digest"], "left")


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a shared directory with no existing archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is stored as
    a response, and the others as revisits that reference it and have no payload. The writer rolls over to a new
    bundle after ``bundle_bytes`` on disk.

    A null ``html`` becomes an empty payload. A null or empty ``url`` is written as ``about:blank``. Whitespace,
    control and non-ASCII characters in URLs are percent-encoded. A row with a null ``page_id`` is always a response.
    Duplicate rows produce duplicate records. Empty input produces an empty index and no bundles. Pages are never
    truncated, and other columns are ignored.

    Task retries are idempotent, writing the same bytes to the same paths. The index is committed last.
    """
    archive_dir = to_absolute_path(pages.sparkSession, archive_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundle(
        bundle_name: str, rows: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        with replacing(f"{archive_dir}/{bundle_name}") as stream:
            writer, entries = FrameWriter(stream, frame_bytes), []
            while stream.tell() < bundle_bytes and (page := next(rows, None)):
                record = _format_record(page, warc_date)
                location = (bundle_name, *writer.add(record), len(record))
                entries.append(
                    (
                        _record_id(page["page_id"], page["digest"]),
                        page["page_id"],
                        *location,
                    )
                )
                if not writer.pending:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(entries, pa.struct(_INDEX_SCHEMA))
                    )
                    entries = []
            writer.finish()
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_INDEX_SCHEMA))
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in split_batches(batches) for page in batch.to_pylist())
        for bundle_idx, first_row in enumerate(rows):
            bundle_name = f"bundle-{TaskContext.get().partitionId():06d}-{bundle_idx:04d}.warc.zst"
            yield from write_bundle(bundle_name, chain([first_row], rows))

    (
        _with_original_ids(pages, min_revisit_bytes)
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{archive_dir}/index")
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by a full or filtered archive index, loading only the frames that contain them.

    The read fails if a bundle is corrupt or does not match the index.

    Returns:
        ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original record ID of a revisit)
        and ``payload``, all as stored in the record.
    """
    archive_dir = to_absolute_path(index.sparkSession, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(f"{archive_dir}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    spans = map(
                        itemgetter("record_id", "offset", "length"), frame_entries
                    )
                    records = [
                        _parse_record(frame[pos : pos + length], record_id)
                        for record_id, pos, length in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return (
        index.repartitionByRange(
            get_cpu_partition_count(index.sparkSession), "bundle", "frame"
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )
