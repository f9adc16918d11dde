"""WARC reader and writer tests. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from meterbook.llm.warc import extract_pages, read_archives, write_archives
from meterbook.llm.warc_format import Gap, Record, build_gzip_record, scan_archive
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

CAPTURE_TIME = datetime(2024, 2, 1, tzinfo=UTC)
BLOCKS = [
    random_text(n, 40 * n**3).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" * (n % 2)
    for n in range(6)
]


def members(compressed: bool) -> list[bytes]:
    fields = {"WARC-Type": "resource", "WARC-Date": "2024-02-01T00:00:00Z"}
    gzip_members = [
        build_gzip_record(fields | {"WARC-Record-ID": f"<urn:n:{n}>"}, block, 6)
        for n, block in enumerate(BLOCKS)
    ]
    return gzip_members if compressed else list(map(gzip.decompress, gzip_members))


def recover_records(
    data: bytes, max_record_bytes: int = 1 << 20
) -> tuple[list[bytes], list[Gap]]:
    entries = list(scan_archive(pa.BufferReader(data), max_record_bytes))
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(data),
    ]
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        entry for entry in entries if isinstance(entry, Gap)
    ]


def pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        documents(spark, rows).selectExpr(
            "doc_id AS page_id", "text AS html", "lang AS url"
        )
    )


@pytest.mark.parametrize("compressed", [True, False])
@pytest.mark.parametrize("harm", ["flip", "cut", "hole"])
def test_skips_only_the_corrupt_record(compressed, harm):
    rng = random.Random(0)
    for corrupt_idx in [1, 2, 3, 4, 5] * 8:
        records = members(compressed)
        record = records[corrupt_idx]
        offset = rng.randrange(
            len(records[corrupt_idx]) // 2, len(records[corrupt_idx]) - 20
        )
        suffix = {
            "flip": bytes([record[offset] ^ 0xFF]) + record[offset + 1 :],
            "cut": b"",
            "hole": record[offset + 9 :],
        }[harm]
        records[corrupt_idx] = (
            record[: rng.randrange(1, offset) if harm == "cut" else offset] + suffix
        )
        blocks, gaps = recover_records(b"".join(records))
        assert blocks == BLOCKS[:corrupt_idx] + BLOCKS[corrupt_idx + 1 :]
        assert [gap[:2] for gap in gaps] == [
            (
                len(b"".join(records[:corrupt_idx])),
                len(b"".join(records[: corrupt_idx + 1])),
            )
        ]


def test_gaps_report_failure_reason():
    first, second = members(False)[1:3]
    corrupt_data_by_reason = {
        "no_version_line": b"junk" * 40_000,
        "bad_header": first.replace(b"Content-Length: ", b"Content-Length: -"),
        "bad_length": first.replace(b"Content-Length: ", b"Content-Length: 1"),
        "truncated": first.replace(b"Content-Length: ", b"Content-Length: 99999"),
        "bad_digest": first.replace(BLOCKS[1][:8], BLOCKS[1][:8].upper()),
        "bad_gzip": members(True)[1][:-5] + b"wrong",
        "too_large": gzip.compress(bytes(1 << 21)),
    }
    for reason, data in corrupt_data_by_reason.items():
        assert recover_records(data + second) == (
            [BLOCKS[2]],
            [Gap(0, len(data), reason)],
        )
    assert recover_records(b"") == ([], [])


def test_reads_multiple_records_from_one_gzip_member():
    entries = scan_archive(
        pa.BufferReader(gzip.compress(b"".join(members(False)))), 1 << 20
    )
    assert [record.block for record in entries] == BLOCKS


def test_size_limit_applies_per_record_not_per_gzip_member():
    fields = {
        "WARC-Type": "resource",
        "WARC-Date": "2024-02-01T00:00:00Z",
        "WARC-Record-ID": "<urn:n:0>",
    }
    blocks = [
        random.Random(n).randbytes(1000) * (2000 if n == 30 else 1000)
        for n in range(70)
    ]
    member = gzip.compress(
        b"".join(
            gzip.decompress(build_gzip_record(fields, block, 0)) for block in blocks
        ),
        1,
    )
    entries = list(scan_archive(pa.BufferReader(member + members(True)[1]), 1 << 20))
    assert entries.pop(30) == Gap(0, len(member), "too_large")
    assert [record.block for record in entries] == [
        *blocks[:30],
        *blocks[31:],
        BLOCKS[1],
    ]


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    records = members(False)
    records[2] = records[2][:-100] + members(True)[0]
    member = gzip.compress(b"".join(records))
    entries = list(scan_archive(pa.BufferReader(member), 1 << 20))
    assert entries.pop(2) == Gap(0, len(member), "bad_length")
    assert [record.block for record in entries] == BLOCKS[:2] + BLOCKS[3:]


def test_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\0" * (17 << 20)
    rows = [
        (1, large_html),
        (2, large_html),
        (3, large_html),
        (3, large_html),
        (None, large_html),
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, huge_html),
    ]
    rows += [(8, "\r\n\r\nWARC/1.1\r\n", "http://a/b c\r\nWARC-Type: x")]
    write_archives(pages(spark, rows), f"{tmp_path}/out", CAPTURE_TIME)
    entries_df = read_archives(spark, f"{tmp_path}/out")

    def make_expected_row(page_id, html, refers_to=None):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    expected = [make_expected_row(n, large_html, 3) for n in (None, 1, 2)] + [
        make_expected_row(*row[:2]) for row in rows[2:4] + rows[5:]
    ]
    assert collect_sorted_rows(extract_pages(entries_df).drop("url")) == expected
    last_page_df = entries_df.where("fields['warc-page-id'] = '8'")
    assert collect_sorted_rows(
        last_page_df, "string(payload)", "fields['warc-target-uri']"
    ) == [(rows[-1][1], "http://a/b%20c%0D%0AWARC-Type:%20x")]
    assert entries_df.where("damage IS NOT NULL").isEmpty()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2024-02-01T00:00:00Z") == len(rows)


def test_large_partition_is_split_into_files_at_record_boundaries(spark, tmp_path):
    rows = [(n, random_text(n, 50)) for n in range(2000)]
    write_archives(
        pages(spark, rows).coalesce(1),
        f"{tmp_path}/out",
        CAPTURE_TIME,
        file_bytes=200_000,
    )
    file_sizes = [file.stat().st_size for file in (tmp_path / "out").glob("*.warc.gz")]
    assert len(file_sizes) > 3 and max(file_sizes) < 250_000
    assert (
        collect_sorted_rows(
            read_archives(spark, f"{tmp_path}/out"),
            "int(fields['warc-page-id'])",
            "string(payload)",
        )
        == rows
    )


def test_large_pages_respect_target_file_size_and_long_url_round_trips(spark, tmp_path):
    rows = [
        (n, random_text(n, 6000), "http://a/" + "b" * (1_100_000 if n == 7 else n))
        for n in range(48)
    ]
    write_archives(
        pages(spark, rows).coalesce(1),
        f"{tmp_path}/out",
        CAPTURE_TIME,
        file_bytes=200_000,
        rename=False,
    )
    file_sizes = [file.stat().st_size for file in (tmp_path / "out").glob("part-*")]
    assert len(file_sizes) > 5 and max(file_sizes) < 250_000
    columns = (
        "int(fields['warc-page-id'])",
        "string(payload)",
        "fields['warc-target-uri']",
    )
    assert (
        collect_sorted_rows(read_archives(spark, f"{tmp_path}/out"), *columns) == rows
    )


@pytest.mark.parametrize("max_loaded_bytes", [0, 1 << 20, None])
def test_reader_reports_gaps_and_recovers_later_records(
    spark, tmp_path, max_loaded_bytes
):
    records = members(True)
    (tmp_path / "a b.warc.gz").write_bytes(records[1] + records[2][:50] + records[3])
    entries_df = read_archives(spark, str(tmp_path), max_loaded_bytes=max_loaded_bytes)
    gap_start = len(records[1])
    expected = [
        (0, False, BLOCKS[1]),
        (gap_start, True, None),
        (gap_start + 50, False, BLOCKS[3]),
    ]
    assert (
        collect_sorted_rows(entries_df, "start", "damage IS NOT NULL", "payload")
        == expected
    )
    with pytest.raises(
        SparkRuntimeException, match=f"Archive is damaged: .* at byte {gap_start} "
    ):
        extract_pages(entries_df, allow_gaps=False)


def test_handles_orphaned_revisit_record_and_empty_input(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "x" * 1000), (2, "x" * 1000)]),
        f"{tmp_path}/two",
        CAPTURE_TIME,
    )
    revisit_df = read_archives(spark, f"{tmp_path}/two").where(
        "fields['warc-type'] = 'revisit'"
    )
    assert collect_sorted_rows(extract_pages(revisit_df)) == [
        (1, None, None, "revisit", None, "about:blank")
    ]
    write_archives(pages(spark, []), f"{tmp_path}/none", CAPTURE_TIME)
    assert extract_pages(read_archives(spark, f"{tmp_path}/none")).isEmpty()
