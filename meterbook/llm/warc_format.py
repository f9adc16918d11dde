"""Serialize, parse and validate WARC 1.1 records (ISO 28500), resynchronizing after corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
EMPTY_MEMBER = zlib.compress(b"", wbits=GZIP_WINDOW)
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (GZIP_MAGIC, *_VERSION_LINES))))
_INVALID_HEADER_BYTE = re.compile(rb"[\x00-\x08\x0E-\x1F]")
_FIRST_READ, _SEARCH_READ = 1 << 13, 1 << 16
_PAGE_BYTES, _HELD_PAGES = 16 << 20, 3


class CorruptRecordError(ValueError):
    """Raised when bytes do not form a valid record. The message names the failed check."""


class Record(NamedTuple):
    """A validated record with lowercase field names. ``start`` and ``end`` delimit the record or its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A skipped byte range, or the gzip member containing it. ``reason`` names the check that failed at its start."""

    start: int
    end: int
    reason: str


def format_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def build_gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE]), level, GZIP_WINDOW
    )


def scan_archive(
    file: pa.NativeFile, max_record_bytes: float, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, together covering every byte.

    After a failed check, scanning resumes at the next gzip member or version line that passes validation. A corrupt
    length is never trusted, so it cannot cause later records to be skipped. The content of a valid gzip member is
    recovered the same way, but with ``inflate`` disabled, so nested members are not decompressed. Members may be any
    size; ``max_record_bytes`` applies to each record inside them.
    """
    offset, size, gap = 0, file.size(), None
    while offset < size:
        try:
            entries, end = _read_entries_at(file, offset, max_record_bytes, inflate)
        except CorruptRecordError as error:
            gap = gap or Gap(offset, size, str(error))
            offset = _find_next_record_start(file, offset + 1)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _find_next_record_start(file: pa.NativeFile, start: int) -> int:
    for offset in range(start, file.size(), _SEARCH_READ):
        if match := _RECORD_START.search(
            file.read_at(_SEARCH_READ + len(_VERSION_LINES[0]), offset)
        ):
            return offset + match.start()
    return file.size()


def _read_entries_at(
    file: pa.NativeFile, start: int, max_bytes: float, inflate: bool
) -> tuple[Iterable[Record | Gap], int]:
    """Read the plain record or gzip member at ``start`` and return its entries and end offset."""
    if not inflate or file.read_at(len(GZIP_MAGIC), start) != GZIP_MAGIC:
        record = _parse_record(file, start, max_bytes)
        return [record], record.end
    member = _GzipMemberReader(file, start)
    return member.entries(max_bytes), member.end


class _GzipMemberReader:
    """A file-like reader for a validated gzip member that keeps only a few decompressed pages in memory.

    Validation checkpoints the decompressor state before each page, so any page can be decompressed independently.
    """

    def __init__(self, file: pa.NativeFile, start: int):
        self._file = file
        self._start = start
        self._size = 0
        self._states = []
        self._pages = {}
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        self.end = start
        while not decompressor.eof:
            self._states.append((decompressor.copy(), self.end))
            page, self.end = self._inflated(decompressor, self.end)
            self._pages, self._size = {len(self._states) - 1: page}, self._size + len(
                page
            )

    def entries(self, max_bytes: float) -> Iterator[Record | Gap]:
        """Yield the member's records and gaps. If it has no valid records, ``max_bytes`` applies to all its content."""
        for entry in scan_archive(self, max_bytes, inflate=False):
            if (
                isinstance(entry, Gap)
                and entry.end - entry.start == self._size > max_bytes
            ):
                entry = entry._replace(reason="too_large")
            yield entry._replace(start=self._start, end=self.end)

    def size(self) -> int:
        return self._size

    def read_at(self, nbytes: int, offset: int) -> bytes:
        parts, end = [], min(offset + nbytes, self._size)
        while offset < end:
            page_idx, page_offset = divmod(offset, _PAGE_BYTES)
            parts.append(self._page(page_idx)[page_offset : page_offset + end - offset])
            offset += len(parts[-1])
        return b"".join(parts)

    def _page(self, page_idx: int) -> bytearray:
        if page_idx not in self._pages:
            if len(self._pages) == _HELD_PAGES:
                del self._pages[next(iter(self._pages))]
            decompressor, offset = self._states[page_idx]
            self._pages[page_idx], _ = self._inflated(decompressor.copy(), offset)
        return self._pages[page_idx]

    def _inflated(self, decompressor, offset: int) -> tuple[bytearray, int]:
        """Decompress the next page and return it with the file offset just past the consumed input."""
        page, start = bytearray(), offset
        while not decompressor.eof and len(page) < _PAGE_BYTES:
            if offset == self._file.size():
                raise CorruptRecordError("truncated")
            compressed = self._file.read_at(
                max(_FIRST_READ, (offset - start) // 2), offset
            )
            try:
                page += decompressor.decompress(compressed, _PAGE_BYTES - len(page))
            except zlib.error as error:
                raise CorruptRecordError("bad_gzip") from error
            offset += len(compressed) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        return page, offset


def _read_header(file: pa.NativeFile, start: int) -> bytes:
    """Read a record header of any length up to the blank line. The search aborts at EOF or an invalid header byte."""
    header = file.read_at(_FIRST_READ, start)
    if not header.startswith(_VERSION_LINES):
        raise CorruptRecordError("no_version_line")
    while BLANK_LINE not in header:
        if start + len(header) == file.size() or _INVALID_HEADER_BYTE.search(header):
            raise CorruptRecordError("truncated")
        header += file.read_at(len(header), start + len(header))
    return header.partition(BLANK_LINE)[0]


def _parse_record(file: pa.NativeFile, start: int, max_bytes: float) -> Record:
    header = _read_header(file, start)
    fields = _fields(header)
    length = int(fields["content-length"])
    block_start = start + len(header) + len(BLANK_LINE)
    end = block_start + length + len(BLANK_LINE)
    if end > file.size():
        raise CorruptRecordError("truncated")
    if file.read_at(len(BLANK_LINE), block_start + length) != BLANK_LINE:
        raise CorruptRecordError("bad_length")
    if length > max_bytes:
        raise CorruptRecordError("too_large")
    block = file.read_at(length, block_start)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("bad_digest")
    return Record(start, end, fields, block)


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields. A duplicate mandatory field means a truncated header ran into the next record's."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    names = [name.lower() for name, _, _ in lines]
    fields = dict(zip(names, (value.strip() for _, _, value in lines)))
    is_well_formed = all(colon for _, colon, _ in lines) and all(
        names.count(name) == 1 for name in MANDATORY_FIELDS
    )
    if not is_well_formed or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad_header")
    return fields


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
