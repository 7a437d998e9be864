"""Read and write WACZ packages: ZIP files of WARC members (no ZIP compression) and CDXJ indexes.

Reading takes two steps and needs no extraction. `read_index` parses each package's central
directory and loads its indexes into a DataFrame of byte ranges, which can be filtered as usual.
`read_records` then reads only those ranges. Its parallelism follows the session's shuffle partition
count, regardless of the number or size of the packages.

Tasks open files through Arrow filesystems, so a folder must be a URI such as `hdfs://` or `s3://`,
or a path mounted on every executor.
"""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from backthen.functions.columns import column
from backthen.llm import zip_directory
from backthen.llm.runtime import prepare_workers, clean_text
from backthen.llm.warc_records import (
    GZIP_WBITS,
    Capture,
    format_record,
    format_index_line,
    parse_index_line,
    parse_record,
)
from backthen.llm.zip_directory import ArchiveError
from backthen.operators.skew import salted_join
from backthen.session import shuffle_partitions
from backthen.stores.location import Location

_PACKAGE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_WARC_NAME = "archive/data.warc.gz"
_INDEX_NAME = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RECORDS_PER_PACKAGE = 250_000
_INDEX_BATCH_ROWS = 8192
_BATCH_ROWS = 256
_RANGE_BYTES = 2 << 20
_MAX_GAP_BYTES = 16 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` to a new folder and return `list_archives`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response and the others become revisits. Rows tied for that id are all responses, and null
    ids sort lowest. Null html is written as an empty payload, other columns are ignored, and empty
    input produces no packages.

    Each task attempt writes its own packages, and Spark commits only the paths from successful
    attempts, so executor loss never causes missing or duplicate records.
    """
    spark = pages.sparkSession
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    prepare_workers(spark)
    folder = Location(spark, folder).qualified()

    def write_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                path, chain([first_row], rows), date, package_bytes
            )
            yield _to_record_batch([(path, n_records)], _PACKAGE_SCHEMA)

    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
    packages = deduplicated.mapInArrow(
        write_packages, from_arrow_schema(_PACKAGE_SCHEMA)
    )
    packages.write.parquet(f"{folder}/packages")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each package `path` committed by `write_archives`, falling back to all `*.wacz`."""
    if Location(spark, f"{folder}/packages").exists():
        return spark.read.parquet(f"{folder}/packages")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz")
    return reader.load(folder).select("path")


def read_index(archives: DataFrame) -> DataFrame:
    """Return `(path, offset, length, url)`, locating each indexed record within its package.

    The job fails with an `ArchiveError` naming the file if a package is corrupt, has no index or
    has ZIP-compressed WARC members.
    """

    def read_package_indexes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (path,) in _rows(batches):
            with _opened(path) as file:
                for entries in batched(
                    _read_index_entries(path, file), _INDEX_BATCH_ROWS
                ):
                    yield _to_record_batch(entries, _INDEX_SCHEMA)

    prepare_workers(archives.sparkSession)
    paths = archives.select("path").repartition(
        shuffle_partitions(archives.sparkSession), "path"
    )
    return paths.mapInArrow(read_package_indexes, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `read_index` rows, coalescing nearby ranges into one read.

    The columns are `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to_record` and
    `payload`, which is empty for a revisit; see `resolve_revisits`.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, entries in groupby(_rows(batches), key=itemgetter(0)):
            with _opened(path) as file:
                for group in _group_nearby_ranges(
                    (offset, offset + size) for _, offset, size in entries
                ):
                    base = group[0][0]
                    content = zip_directory.read_range(file, base, group[-1][1] - base)
                    raw_records = (
                        content[start - base : end - base] for start, end in group
                    )
                    yield _to_record_batch(
                        list(map(parse_record, raw_records)), _RECORD_SCHEMA
                    )

    prepare_workers(index.sparkSession)
    ranges = index.select("path", "offset", "length").repartition(
        shuffle_partitions(index.sparkSession),
        "path",
        floor(col("offset") / _RANGE_BYTES),
    )
    sorted_ranges = ranges.sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, col_names: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `col_names` from its response, whose page id is added as `refers_to`.

    `refers_to` is null for other records. If the response is missing, the filled values are null.
    `records` is scanned several times, so drop unneeded columns and materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *map(column, col_names),
    )
    revisits = salted_join(
        records.where(is_revisit).drop(*col_names),
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        spread_by="record_id",
        how="left",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload or, for a revisit, the original page's id and URL."""
    payload = clean_text("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = expr(
        "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    return salted_join(
        pages, originals, "digest", spread_by="page_id", how="left"
    ).select(
        "page_id",
        "url",
        "digest",
        when(~is_revisit, col("payload")).alias("payload"),
        col("original.page_id").alias("original_id"),
        col("original.url").alias("original_url"),
    )


def _write_package(
    path: str, rows: Iterator[tuple], date: datetime, max_bytes: int
) -> int:
    """Write rows until the package reaches its size or record limit. Return the record count."""
    filesystem, fs_path = _resolve_filesystem(path)
    index_lines = []
    offset = 0
    digest = hashlib.sha256()
    with filesystem.open_output_stream(fs_path, buffer_size=_RANGE_BYTES) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            with package.open(_WARC_NAME, "w", force_zip64=True) as member:
                for page_id, url, payload_digest, payload, *original in rows:
                    capture = Capture(page_id, url, payload_digest)
                    content = (
                        Capture(*original, payload_digest)
                        if payload is None
                        else payload
                    )
                    record = format_record(capture, content, date)
                    member.write(record)
                    digest.update(record)
                    location = {"filename": basename(_WARC_NAME), "offset": offset}
                    index_lines.append(
                        format_index_line(capture, date, length=len(record), **location)
                    )
                    offset += len(record)
                    if offset >= max_bytes or len(index_lines) == _RECORDS_PER_PACKAGE:
                        break
            index = "".join(sorted(index_lines)).encode()
            package.writestr(_INDEX_NAME, index, zipfile.ZIP_DEFLATED)
            resources = [
                _resource_descriptor(_WARC_NAME, offset, digest.hexdigest()),
                _resource_descriptor(
                    _INDEX_NAME, len(index), hashlib.sha256(index).hexdigest()
                ),
            ]
            manifest = {"profile": "data-package", "resources": resources}
            package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _resource_descriptor(name: str, size: int, digest: str) -> dict:
    return {
        "name": basename(name),
        "path": name,
        "bytes": size,
        "hash": f"sha256:{digest}",
    }


def _read_index_entries(path: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = list(zip_directory.read_directory(file))
    warcs = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if warcs and not indexes:
        raise ArchiveError("there is no index")
    if any(member.method != zip_directory.STORED for member in warcs):
        raise ArchiveError(
            "a WARC member is compressed by ZIP and can't be read in ranges"
        )
    warc_ranges = {
        basename(member.name): (
            zip_directory.data_offset(file, member),
            member.stored_size,
        )
        for member in warcs
    }
    for index in indexes:
        chunks = zip_directory.read_member(file, index)
        chunks = (
            zip_directory.inflate(chunks, GZIP_WBITS)
            if index.name.endswith(".gz")
            else chunks
        )
        for entry in filter(None, map(parse_index_line, _iter_lines(chunks))):
            start, size = warc_ranges.get(basename(entry["filename"]), (0, 0))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= size:
                raise ArchiveError(f"the index points outside {entry['filename']}")
            yield path, start + offset, length, entry.get("url")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _group_nearby_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group nearby sorted byte ranges so that each group can be fetched in one bounded read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES
            or end - group[0][0] > _RANGE_BYTES
            or len(group) == _INDEX_BATCH_ROWS
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, LookupError, zlib.error) as error:
            raise ArchiveError(f"{path}: {error}") from error


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop path to an Arrow filesystem and path, mapping `s3a` to `s3`."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            batch_slice = batch.slice(start, _BATCH_ROWS)
            yield from zip(*(values.to_pylist() for values in batch_slice.columns))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)
