"""Write pages as WARC (web archive) files and read them back, recovering valid records from corrupt files."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from math import inf
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook.llm.arrays import iter_chunks
from meterbook.llm.frames import broadcast_if_small, materialize
from meterbook.llm.warc_format import (
    BLANK_LINE,
    EMPTY_MEMBER,
    Gap,
    Record,
    build_gzip_record,
    format_digest,
    scan_archive,
)
from meterbook.operators.keyed import skew_join
from meterbook.sources.files import Folder
from meterbook.sources.scratch import scratch_scope

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TARGET_FILE_BYTES = 48 << 20
# Spark rolls over to a new file by line count, so each line is sized to represent an equal fraction of a file.
_LINES_PER_FILE = 48
_ARCHIVE_GLOB = "{*.warc,*.warc.gz,part-*.txt}"
_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 4 << 20

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    level: int = 3,
    file_bytes: int = TARGET_FILE_BYTES,
    rename: bool = True,
) -> None:
    """Write one gzipped record per row of ``pages`` (page_id, url, html) to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: every row with the highest page_id is written as a response, and the others as revisits of it. The
    ID is stored in the WARC-Page-ID header, which is omitted for null IDs. A null url is written as about:blank.
    Pages and urls have no length limit, and empty input produces no records.

    Output goes through Spark's file writer, so retried and speculative tasks leave no partial or duplicate files.
    Files roll over at a record boundary after about ``file_bytes``, regardless of partition size.
    With ``rename=False``, files keep Spark's part-file names, which ``read_archives`` also accepts. This saves one
    rename per file, which is a copy on object stores.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(string(html), '')) AS payload",
    ).withColumn("content", sha2("payload", 256))
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["payload"], _CHUNK_BYTES)
        )
        members = (
            _build_page_record(**page, date=date, level=level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for packed in _pack_members(members, file_bytes // _LINES_PER_FILE):
            yield pa.record_batch(
                {"line": pa.array([_strip_last_byte(packed)], pa.binary())}
            )

    with scratch_scope():
        duplicates = materialize(
            payloads.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
            .where("copies > 1")
        )
        records = payloads.join(broadcast_if_small(duplicates), "content", "left").drop(
            "content", "copies"
        )
        lines = records.mapInArrow(encode_batches, "line binary").selectExpr(
            "string(line)"
        )
        lines.write.option("maxRecordsPerFile", _LINES_PER_FILE).text(
            output_dir, compression="none", lineSep="\0"
        )
    output_folder = Folder(pages.sparkSession, output_dir)
    for name in output_folder.names_in(".") if rename else ():
        if name.endswith(".txt"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.UUID(bytes=hashlib.md5(f'{page_id} {digest}'.encode()).digest(), version=3).urn}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    date: str,
    level: int,
):
    is_revisit = response_id not in (None, page_id)
    digest = format_digest(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]+", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(response_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return build_gzip_record(
        fields, http_header + BLANK_LINE + (b"" if is_revisit else payload), level
    )


def _pack_members(members: Iterable[bytes], target_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into chunks, flushing each once it reaches ``target_bytes``.

    A chunk of about n times the target is padded with empty members to occupy n lines, up to the end of its file.
    """
    buffer, line_count = bytearray(), 0
    for member in members:
        buffer += member
        if len(buffer) >= target_bytes:
            chunk_lines = min(
                round(len(buffer) / target_bytes),
                _LINES_PER_FILE - line_count % _LINES_PER_FILE,
            )
            yield from [bytes(buffer), *[EMPTY_MEMBER] * (chunk_lines - 1)]
            buffer = bytearray()
            line_count = line_count + chunk_lines
    if buffer:
        yield bytes(buffer)


def _strip_last_byte(members: bytes) -> bytes:
    """Drop the last byte of the gzip members, which the text writer restores as the NUL line separator.

    That byte is the most significant byte of the last member's uncompressed size, so it is zero below 16 MiB. If it
    is nonzero, an empty member is appended first.
    """
    return (members + EMPTY_MEMBER if members[-1] else members)[:-1]


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: float = inf,
    max_loaded_bytes: int | None = None,
) -> DataFrame:
    """Read .warc, .warc.gz and Spark part files under ``input_dir``, returning one row per valid record or gap.

    Every row has the file ``path`` and a byte range. Records have ``fields`` with lowercase names, ``http_head`` if
    they contain an HTTP message, and ``payload``. Gaps (skipped byte ranges) instead have ``damage``, which names the
    failed check; these rows serve as the quarantine log. To guard against malicious archives, set
    ``max_record_bytes`` so that larger records are also reported as gaps.

    Spark loads each file through its own file systems and rejects files over 2 GB. Set ``max_loaded_bytes`` to stream
    larger files through PyArrow's file systems instead, which must then be accessible from the executors.
    """
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=_ARCHIVE_GLOB, recursiveFileLookup=True
    )
    contents = files.select("path", "content")
    if max_loaded_bytes is not None:
        large_files = files.where(col("length") > max_loaded_bytes).selectExpr(
            "path", "binary(NULL)"
        )
        contents = (
            files.where(col("length") <= max_loaded_bytes)
            .select("path", "content")
            .union(large_files)
        )

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open_input_file(path)
                ) as file:
                    yield from (
                        _to_entry_row(path, entry)
                        for entry in scan_archive(file, max_record_bytes)
                    )

    return contents.mapInArrow(
        lambda batches: _to_record_batches(iter_entries(batches)),
        from_arrow_schema(ENTRY_SCHEMA),
    )


def _open_input_file(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return pa.OSFile(unquote(path.removeprefix("file:")))
    filesystem, fs_path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return filesystem.open_input_file(fs_path)


def _to_entry_row(path: str, entry: Record | Gap) -> tuple:
    if isinstance(entry, Gap):
        return path, entry.start, entry.end, entry.reason, None, None, None
    http_header, payload = None, entry.block
    if entry.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = entry.block.partition(BLANK_LINE)
    return path, entry.start, entry.end, None, entry.fields, http_header, payload


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry[-1] or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(buffer, pa.struct(ENTRY_SCHEMA))
            )
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(ENTRY_SCHEMA)))


def extract_pages(entries: DataFrame, allow_gaps: bool = True) -> DataFrame:
    """Return one row per response or revisit record in the output of ``read_archives``.

    The columns are page_id, payload_bytes, payload_digest (hex SHA-1), record_type, refers_to and url. A revisit takes
    its size, digest and ``refers_to`` (a page_id) from the response it references; these are null if that response is
    missing. With ``allow_gaps=False``, any gap in ``entries`` raises an error.
    """
    gap_error = raise_error(
        concat_ws(
            " ", lit("Archive is damaged:"), "damage", lit("at byte"), "start", "path"
        )
    )
    is_page = expr("fields['warc-type'] IN ('response', 'revisit')")
    records = materialize(
        entries.where(
            is_page
            if allow_gaps
            else when(isnull("damage"), is_page).otherwise(gap_error)
        ).selectExpr(
            "try_cast(fields['warc-page-id'] AS bigint) AS page_id",
            "fields['warc-type'] AS record_type",
            "fields['warc-target-uri'] AS url",
            "fields['warc-record-id'] AS record_id",
            "fields['warc-refers-to'] AS response",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy(col("record_id").alias("response")).agg(
        expr(
            "max(struct(page_id AS refers_to, payload_bytes, payload_digest)) AS original"
        )
    )
    revisits = skew_join(
        records.where("record_type = 'revisit'"), originals, ["response"]
    )
    pages = responses.unionByName(
        revisits.select("page_id", "record_type", "url", "original.*"), True
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
