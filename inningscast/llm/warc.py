"""Writer and validating reader for gzip-compressed WARC archives."""

from __future__ import annotations

import base64
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import BinaryIO, TypeVar
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inningscast.functions.names import named
from inningscast.llm.columns import null_to_empty
from inningscast.llm.kernels.warc_records import (
    serialize_record,
    gzip_member,
    read_records,
)
from inningscast.llm.kernels.words import pieces
from inningscast.operators.joins import join_lookup, materialize_with_size

T = TypeVar("T")

RECORD_SCHEMA = (
    "archive string, offset long, status string, record_type string, url string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_NO_URL = "about:blank"
_MEGABYTE = 2**20
_RENAMES_AT_ONCE = 64


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    archive_megabytes: int = 32,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the rest as revisit records that refer to it. Only digests are
    grouped, with partial aggregation, so any number of duplicates is safe. Spark commits the files,
    so any file system it supports can be used and task retries do not duplicate output.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A null id sorts last
    and is omitted from the header. Ties on id are broken by URL; rows with the same id and URL as
    the response are also responses. Payloads are never truncated. Empty input produces no records.
    """
    payload = null_to_empty(named(html_col)).cast("binary")
    payloads_df = pages.select(
        F.struct(
            named(id_col).isNull().alias("unnamed"),
            named(id_col).alias("id"),
            F.coalesce(named(url_col).cast("string"), F.lit(_NO_URL)).alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals = materialize_with_size(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    chunks_df = join_lookup(payloads_df, originals, ["sha1"]).mapInArrow(
        partial(_encode_archive_chunks, captured_at=captured_at), "line binary"
    )
    writer = chunks_df.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", archive_megabytes).text(
        folder, "none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, folder)


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` in parallel, returning one row per record.

    Archives are decompressed one gzip member at a time. Records are framed by ``Content-Length``
    and verified against their block and payload digests, giving a ``status`` of ``ok`` or
    ``bad_digest``. A corrupt section produces one row with ``bad_gzip``, ``bad_header``,
    ``bad_length`` or ``truncated``, and subsequent records are still read. Header names are
    lowercased. Revisit records have no ``payload``. Empty archives produce no rows.

    By default, Spark loads each archive in full from any file system it supports. For archives of
    hundreds of megabytes, set ``streamed`` to read incrementally through PyArrow's file systems.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path, stream in _open_archives(batches):
            with stream:
                for records in _batch_by_size(
                    read_records(stream), _estimate_record_bytes
                ):
                    rows = [{"archive": archive_path, **record} for record in records]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    archives_df = (
        files_df.select("path") if streamed else files_df.select("path", "content")
    )
    return archives_df.mapInArrow(parse_archives, RECORD_SCHEMA)


def _build_page_record(row: dict, captured_at: str) -> bytes:
    """Serialize a page as a response or revisit record."""
    page = row["page"]
    original = row["original"]
    payload = row["payload"]

    def build_record_id(page_info: dict) -> str:
        name = f"{page_info['url']} {page_info['id']} {row['sha1']} {captured_at}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["id"],
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if original in (None, page):
        return serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": captured_at,
        ORIGINAL_PAGE_FIELD: original["id"],
    }
    return serialize_record(fields, http_header)


def _encode_archive_chunks(
    batches: Iterator[pa.RecordBatch], captured_at: str
) -> Iterator[pa.RecordBatch]:
    """Yield gzip members in chunks of about 1 MB, omitting each chunk's trailing zero byte.

    The text sink restores that byte as the line separator. A member ends with the high byte of its
    uncompressed size, which is zero below 16 MB. After a larger one, an empty member is appended to
    supply the zero.
    """
    members = (
        gzip_member(_build_page_record(row, captured_at))
        for batch in batches
        for row_slice in pieces(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    for chunk in map(b"".join, _batch_by_size(members, len)):
        terminated_chunk = chunk if chunk.endswith(b"\0") else chunk + gzip_member(b"")
        yield pa.record_batch({"line": [terminated_chunk[:-1]]})


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the output files to use the ``.warc.gz`` extension that other WARC tools expect.

    Renames are I/O-bound, so they run concurrently.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.listStatus(hadoop_path(folder))

    def rename_files(indices: range) -> None:
        for index in indices:
            source = files[index].getPath().toString()
            target = source.removesuffix(".txt") + ".warc.gz"
            if source.endswith(".txt") and not fs.rename(
                hadoop_path(source), hadoop_path(target)
            ):
                raise OSError(f"Could not rename {source} to {target}")

    file_indices = range(len(files))
    index_groups = [
        file_indices[start::_RENAMES_AT_ONCE]
        for start in file_indices[:_RENAMES_AT_ONCE]
    ]
    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(pool.map(rename_files, index_groups))


def _open_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for index, archive_path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.schema.names:
                yield archive_path, io.BytesIO(batch["content"][index].as_py())
            else:
                fs, fs_path = arrow_fs.FileSystem.from_uri(
                    quote(archive_path, safe="/:@")
                )
                yield archive_path, fs.open_input_file(fs_path)


def _estimate_record_bytes(record: dict) -> int:
    return 1024 + len(record.get("payload") or b"")


def _batch_by_size(items: Iterable[T], size: Callable[[T], int]) -> Iterator[list[T]]:
    """Group consecutive items into batches, flushing each batch once it reaches 1 MB."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size(item)
        if batch_bytes >= _MEGABYTE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
