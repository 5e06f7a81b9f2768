"""Tests for WARC round trips, format compatibility and corruption handling."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from inningscast.llm import queries, warc
from inningscast.llm.kernels.warc_records import digest, serialize_record, read_records
from inningscast.llm.warc import read_warc, write_warc
from tests.llm.corpora import PAGE_SCHEMA, make_df, with_conflicting_columns
from tests.support import assert_same_rows
from tests.support import read_records as read_table

RECORD = serialize_record({"WARC-Type": "resource"}, b"0123456789")
GZIP_MEMBER = gzip.compress(RECORD)


def test_warc_round_trip_returns_every_page(spark, corpus_dir):
    payloads = {
        r["page_id"]: (r["html"] or "").encode()
        for r in read_table(corpus_dir, "pages")
    }
    expected, first_id_by_payload = [], {}
    for page_id, payload in sorted(payloads.items()):
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha1,
                record_type,
                first_id_by_payload.get(payload),
                "ok",
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_same_rows(queries.warc_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("streamed", [False, True])
def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path, streamed):
    bodies = [random.Random(i).randbytes(600_000).hex() for i in range(4)] + [
        "é" * 9_000_000,
        "",
    ]
    pages_df = make_df(
        spark,
        [(i, f"http://a.test/{i}", body) for i, body in enumerate(bodies)],
        PAGE_SCHEMA,
    )
    output_dir = tmp_path / "some archives"
    write_warc(pages_df.coalesce(1), str(output_dir), archive_megabytes=1)
    files = {file.name: file.read_bytes() for file in output_dir.glob("part-*")}
    assert len(files) == 3 and all(name.endswith(".warc.gz") for name in files)

    rows = read_warc(spark, str(output_dir), streamed).collect()
    assert sorted((r.url, r.status, r.payload.decode()) for r in rows) == [
        (f"http://a.test/{i}", "ok", body) for i, body in enumerate(bodies)
    ]
    for row in rows:
        record = gzip.decompress(files[row.archive.rpartition("/")[2]][row.offset :])
        assert record.startswith(b"WARC/1.1\r\n") and row.url.encode() in record[:400]


def test_renames_all_archives_when_count_exceeds_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_RENAMES_AT_ONCE", 3)
    pages_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "id page_id", "'u' url", "id html"
    )
    write_warc(pages_df, str(tmp_path / "a"))
    assert [file.suffixes[-2:] for file in tmp_path.glob("a/part-*")] == [
        [".warc", ".gz"]
    ] * 8
    records = read_warc(spark, str(tmp_path / "a")).collect()
    assert sorted(int(record.payload) for record in records) == list(range(8))


def test_revisit_records_with_small_payloads_null_ids_and_duplicate_rows(
    spark, tmp_path, nothing_is_small
):
    rows = [
        (3, "u", "large"),
        (3, "u", "large"),
        (None, "v\r\nX: y", "large"),
        (4, None, "large"),
    ]
    rows += [(5, "w", "tiny"), (6, "x", "tiny")]
    write_warc(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA)),
        str(tmp_path / "a"),
        min_revisit_bytes=5,
    )
    records = read_warc(spark, str(tmp_path / "a")).collect()
    assert sorted(
        (r.url, r.record_type, r.headers.get("warc-page-id")) for r in records
    ) == [
        ("about:blank", "revisit", "4"),
        ("u", "response", "3"),
        ("u", "response", "3"),
        ("v%0D%0AX: y", "revisit", None),
        ("w", "response", "5"),
        ("x", "response", "6"),
    ]
    referenced_ids = {r.headers["warc-refers-to"] for r in records if r.payload is None}
    assert referenced_ids == {
        r.headers["warc-record-id"] for r in records if r.url == "u"
    }


# These gzip members are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("member", "statuses"),
    [
        (gzip.compress(RECORD.replace(b"0123", b"3210")), ["bad_digest"]),
        (
            gzip.compress(
                serialize_record({"WARC-Payload-Digest": digest(b"a")}, b"b")
            ),
            ["bad_digest"],
        ),
        (gzip.compress(RECORD.replace(b"Length: 10", b"Length: 9")), ["bad_length"]),
        (gzip.compress(RECORD.replace(b"Length: 10", b"Length: 99")), ["bad_length"]),
        (gzip.compress(RECORD.replace(b"Length: 10", b"Length: -1")), ["bad_header"]),
        (gzip.compress(b"no record"), ["bad_header"]),
        (GZIP_MEMBER[:-8] + bytes(8), ["bad_gzip"]),
        (b"noise \x1f\x8b\x08\xff" * 5000, ["bad_gzip"]),
        (gzip.compress(RECORD * 2) + gzip.compress(b""), ["ok", "ok"]),
    ],
    ids=range(9),
)
def test_reports_corruption_without_losing_other_records(member, statuses):
    records = list(read_records(io.BytesIO(GZIP_MEMBER + member + GZIP_MEMBER)))
    assert [record["status"] for record in records] == ["ok", *statuses, "ok"]
    assert (
        records[-1]["offset"] == len(GZIP_MEMBER + member)
        and records[-1]["payload"] == b"0123456789"
    )


def test_reports_truncation_at_any_byte():
    for length in range(1, len(GZIP_MEMBER)):
        records = read_records(io.BytesIO(GZIP_MEMBER + GZIP_MEMBER[:length]))
        assert [record["status"] for record in records] == ["ok", "truncated"]
