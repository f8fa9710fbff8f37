"""Read and write WARC records in ZIP packages that follow the WACZ layout.

A package contains uncompressed ``archive/*.warc[.gz]`` members and ``indexes/*.cdx[j][.gz]`` indexes. Packages are
never extracted. ZIP directories and indexes are loaded as DataFrames, which can be filtered as usual, and each record
is then fetched by byte range. This lets many tasks read one large package in parallel.

Executors open paths through ``pyarrow.fs``, so local, HDFS and object store paths are all supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    raise_error,
)

from ledgerfold.llm import warc_records
from ledgerfold.llm.columns import with_lookup
from ledgerfold.llm.rows import map_rows
from ledgerfold.llm.zip_directory import DEFLATED, STORED, read_members
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import attach
from ledgerfold.operators.timeline import task_count
from ledgerfold.sources.scratch import materialize

ARCHIVE_FILE = "data.warc.gz"
READ_BYTES = 1 << 18
SPLIT_BYTES = 8 << 20


def find_packages(
    spark: SparkSession, input_dir: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list matching file paths in a ``package`` column, without opening the files."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(input_dir)
    )
    return files_df.selectExpr("path AS package")


def list_members(packages_df: DataFrame) -> DataFrame:
    """List each ZIP member's ``package``, ``name``, ``method``, ``start``, ``length`` and uncompressed ``size``.

    Null and duplicate paths are dropped. A corrupt package fails the job with an error that includes its path.
    """

    def read_package_members(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                yield from (row | member._asdict() for member in read_members(file))

    paths_df = _repartition_by_keys(
        packages_df.select("package").dropna(), "package"
    ).distinct()
    return map_rows(
        paths_df,
        read_package_members,
        "package string, name string, method int, start long, length long, size long",
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return each indexed record's ``package``, ``url`` and byte range (``start``, ``length``) within the package.

    The job fails if a package has archives but no index, or if an index references an archive that is missing or
    ZIP-compressed, which rules out range reads.
    """
    members_df = materialize(list_members(packages_df))
    archives_df = members_df.where(col("name").rlike(r"\.warc(\.gz)?$"))
    indexes_df = members_df.where(col("name").rlike(r"\.cdxj?(\.gz)?$"))
    unindexed_archive = archives_df.join(indexes_df, "package", "left_anti").first()
    if unindexed_archive:
        raise ValueError(f"{unindexed_archive.package} has no index")

    def read_entries(rows: Iterator[dict]) -> Iterator[dict]:
        for member in rows:
            with _open_package(member["package"]) as file:
                entries = map(warc_records.parse_index_line, _lines(file, member))
                yield from (
                    entry | {"package": member["package"]} for entry in entries if entry
                )

    schema = "package string, url string, filename string, offset long, length long"
    entries_df = map_rows(
        _repartition_by_keys(indexes_df, "package", "name"), read_entries, schema
    )
    stored_df = archives_df.where(col("method") == STORED)
    stored_df = stored_df.selectExpr(
        "concat(package, '/', substring_index(name, '/', -1)) AS archive", "start"
    )
    join_key = concat_ws("/", "package", "filename")
    missing_archive_error = raise_error(
        concat(join_key, lit(" is indexed, but is not a stored member"))
    )
    start = coalesce(col("member.start"), missing_archive_error) + col("offset")
    return with_lookup(entries_df, join_key, stored_df, "member").select(
        "package", "url", start.alias("start"), "length"
    )


def read_records(entries_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, reading each ``split_bytes`` split sequentially.

    The columns are ``record_type``, ``record_id``, ``refers_to``, ``page_id``, ``url``, ``date`` and ``payload``.
    Missing headers are null, and revisit records have an empty payload.
    """

    def fetch_records(rows: Iterator[dict]) -> Iterator[dict]:
        for package, ranges in groupby(rows, itemgetter("package")):
            with _open_package(package) as file:
                yield from (
                    warc_records.parse_record(data)
                    for data in _read_ranges(file, ranges)
                )

    ranges_df = _repartition_by_keys(
        entries_df.select("package", "start", "length"),
        "package",
        expr(f"start DIV {split_bytes}"),
    )
    header_schema = "record_type string, record_id string, refers_to string, page_id string, url string, date string"
    return map_rows(
        ranges_df.sortWithinPartitions("package", "start"),
        fetch_records,
        f"{header_schema}, payload binary",
    )


def describe_captures(records_df: DataFrame) -> DataFrame:
    """Return each record's page id, record type, and the size and SHA-1 digest of its full payload.

    For a revisit, the size, digest and ``refers_to`` page id come from the referenced record, and are null if that
    record is missing.
    """
    stat_exprs = (
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    id_exprs = "try_cast(page_id AS bigint) AS page_id", "record_id", "refers_to"
    stats_df = materialize(records_df.selectExpr(*id_exprs, *stat_exprs, "record_type"))
    non_revisits_df = stats_df.where("NOT record_type <=> 'revisit'").drop("refers_to")
    originals_df = (
        non_revisits_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits_df = stats_df.where("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    return non_revisits_df.unionByName(
        attach(revisits_df, originals_df, ["record_id"]), allowMissingColumns=True
    ).drop("record_id")


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to new packages and return their paths as ``package``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored and
    the rest become revisit records. Each task attempt writes its own files and only those from successful attempts
    are returned, so use the returned paths instead of listing the directory.

    Null html becomes an empty payload, and a missing URL gets a placeholder. Each id must identify a single page.
    Duplicate rows produce identical records, and rows with a null id are dropped. Empty input produces no packages.
    Other columns are ignored.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    valid_df = pages_df.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).where("page_id IS NOT NULL")
    dedup_candidates_df = valid_df.where(octet_length("payload") >= min_revisit_bytes)
    digests_df = materialize(
        dedup_candidates_df.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    joined_df = attach(
        digests_df,
        summarize(digests_df, ["digest"], original="max(page_id)"),
        ["digest"],
    )
    revisits_df = materialize(
        joined_df.where("page_id != original").select("page_id", "original").distinct()
    )
    output_df = with_lookup(valid_df, col("page_id"), revisits_df, "revisit").select(
        *valid_df.columns, "revisit.original"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            package = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            _write_package(package, chain([first_row], rows), package_bytes, date)
            yield {"package": package}

    return materialize(map_rows(output_df, write_partition, "package string"))


def _write_package(
    package: str, pages: Iterator[dict], target_bytes: int, date: str
) -> None:
    """Stream pages into a new package until the iterator is exhausted or the archive reaches ``target_bytes``."""
    file_system, path = _resolve_path(package)
    file_system.create_dir(path.rpartition("/")[0])
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(
        path, buffer_size=READ_BYTES
    ) as stream, zipfile.ZipFile(stream, "w") as zip_file:
        with zip_file.open(f"archive/{ARCHIVE_FILE}", "w", force_zip64=True) as archive:
            for page in pages:
                uri = warc_records.target_uri(page["page_id"], page["url"])
                record = warc_records.build_record(
                    page["page_id"], uri, page["payload"], page["original"], date
                )
                index_lines.append(
                    warc_records.build_index_line(
                        uri, date, ARCHIVE_FILE, offset, len(record)
                    )
                )
                checksum.update(record)
                offset += archive.write(record)
                if offset >= target_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, 1)
        resources = [
            _resource(f"archive/{ARCHIVE_FILE}", offset, checksum.hexdigest()),
            _resource(
                "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(manifest))


def _resource(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _resolve_path(package: str) -> tuple[FileSystem, str]:
    """Resolve a package's file system and path. URIs are percent-encoded because Spark returns them unescaped."""
    return FileSystem.from_uri(
        package if package.startswith("/") else quote(package, safe="/:@")
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_path(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{package} is damaged: {error}") from error


def _read_ranges(file: pa.NativeFile, ranges: Iterable[dict]) -> Iterator[bytes]:
    """Read byte ranges sorted by offset, using a read-ahead buffer so nearby records share one request."""
    buffer, buffer_start = b"", 0
    for start, length in map(itemgetter("start", "length"), ranges):
        if start + length > buffer_start + len(buffer):
            buffer = file.read_at(max(length, READ_BYTES), start)
            buffer_start = start
        yield buffer[start - buffer_start : start - buffer_start + length]


def _lines(file: pa.NativeFile, member: dict) -> Iterator[bytes]:
    """Read a ZIP member in chunks and yield its lines. The member may be deflated, gzipped or both."""
    end = member["start"] + member["length"]
    chunks = (
        file.read_at(min(READ_BYTES, end - offset), offset)
        for offset in range(member["start"], end, READ_BYTES)
    )
    if member["method"] not in (STORED, DEFLATED):
        raise ValueError(
            f"{member['name']} is packed by the unsupported method {member['method']}"
        )
    if member["method"] == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member["name"].endswith(".gz"):
        chunks = _decompress_chunks(chunks, warc_records.GZIP_BITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_chunks(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                decompressor
                if decompressor and not decompressor.eof
                else zlib.decompressobj(wbits)
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("an index is cut short")


def _repartition_by_keys(df: DataFrame, *keys) -> DataFrame:
    """Repartition by key. Each row triggers heavy I/O, so Spark must not coalesce the small partitions."""
    return df.repartition(task_count(df.sparkSession), *keys)
