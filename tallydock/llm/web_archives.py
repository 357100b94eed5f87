"""Write pages to ZIP-packaged web archives (WACZ) and read their records without extracting them.

A package holds WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes under ``indexes/``. The
reader gets member offsets from the ZIP metadata and record offsets from the indexes. Any set of records, even from a
single large package, can then be fetched with parallel range reads.
"""

import gzip
import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.corpus import with_surrogate_key
from tallydock.llm.tasks import (
    Columns,
    blocks,
    locate,
    map_partitions,
    choose_num_partitions,
)
from tallydock.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    format_index_line,
    parse_record,
)
from tallydock.llm.zip_archives import STORED, InvalidArchiveError, ZipArchive
from tallydock.operators.joins import skew_aware_join
from tallydock.sources.scratch import create_folder, stored

MIN_REVISIT_BYTES = 1000
MAX_PACKAGE_BYTES = 256 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_READ_RANGE_BYTES = 1 << 20
_TASK_BYTES = 32 << 20


def _write_package(
    location: str, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Write pages until the iterator is exhausted or ``package_bytes`` is reached. Return the number written."""
    (filesystem, path), index_lines, size, checksum = (
        locate(location),
        [],
        0,
        hashlib.sha256(),
    )
    with filesystem.open_output_stream(
        path, buffer_size=1 << 20
    ) as sink, zipfile.ZipFile(sink, "w") as package:
        with package.open(_WARC, "w", force_zip64=True) as member:
            for page in pages:
                record = format_record(page, date)
                index_lines.append(
                    format_index_line(
                        page, date, _WARC.removeprefix("archive/"), size, len(record)
                    )
                )
                checksum.update(record)
                size += member.write(record)
                if size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, 1)
        resources = [
            {
                "name": name.partition("/")[2],
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for name, digest, length in (
                (_WARC, checksum, size),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = MAX_PACKAGE_BYTES,
    captured_at: datetime = UNKNOWN_TIME,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to WACZ packages in a new folder. Return each ``package`` with its ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisits. Null ids sort lowest, and only one of several identical rows is the
    response. Null HTML is treated as empty, a null id or URL is omitted from the record, and other columns are ignored.
    Each task attempt writes new file names, so only the returned packages are valid. The result is also saved as
    ``packages``.
    """
    folder, date = (
        create_folder(pages.sparkSession, folder),
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = (page for block in blocks(batches) for page in block.to_pylist())
        for first_page in page_iter:
            location = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                location, itertools.chain([first_page], page_iter), date, package_bytes
            )
            yield {"package": [location], "n_records": [count]}

    payload = F.col("text").cast("binary")
    hashed_pages = with_surrogate_key(pages, id_column, html_column).select(
        "key",
        "id",
        F.col("row")[url_column].alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.max(F.struct("id", "key", "url")).alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    pages_with_original = skew_aware_join(
        hashed_pages, stored(duplicates.drop("n")), ["digest"], "left"
    ).withColumns(
        {
            "id": F.col("id").cast("string"),
            "original": F.when(
                F.col("original.key") != F.col("key"), F.col("original")
            ),
        }
    )
    return stored(
        map_partitions(
            pages_with_original, write_partition, "package string, n_records long"
        ),
        f"{folder}/packages",
    )


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``package`` paths under a folder or glob pattern, for reading externally produced archives."""
    files = spark.read.load(
        pattern, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("package"))


def _read_index_entries(location: str) -> Iterator[tuple]:
    with ZipArchive(location) as package:
        members = package.members()
        indexes = [
            member
            for name, member in members.items()
            if _INDEX_NAME_PATTERN.fullmatch(name)
        ]
        if not indexes:
            raise InvalidArchiveError("the package has no index")
        warc_ranges = {
            name.removeprefix("archive/"): (package.data_offset(member), member.size)
            for name, member in members.items()
            if name.startswith("archive/") and member.method == STORED
        }
        for index in indexes:
            lines = (
                gzip.open(package.open(index))
                if index.name.endswith(".gz")
                else package.open(index)
            )
            for line in filter(bytes.strip, lines):
                entry = json.loads(line.split(b" ", 2)[2])
                name, offset, length = (
                    entry["filename"],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if name not in warc_ranges or offset + length > warc_ranges[name][1]:
                    raise InvalidArchiveError(
                        f"{name} is missing, compressed or shorter than its index says"
                    )
                yield location, name, entry.get("url"), entry.get("mime"), warc_ranges[
                    name
                ][0] + offset, length


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``package``, member, URL, MIME type, offset in the package and length."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = (path for batch in batches for path in batch["package"].to_pylist())
        entries = itertools.chain.from_iterable(map(_read_index_entries, paths))
        return ({"entry": list(chunk)} for chunk in itertools.batched(entries, 10_000))

    locations = packages.select("package").dropna().distinct()
    schema = "entry struct<package string, member string, url string, mime string, offset long, length long>"
    return stored(
        map_partitions(
            locations.repartition(max(locations.count(), 1)), read_partition, schema
        ).select("entry.*")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for any subset of ``read_index`` rows, coalescing nearby records into a single range read.

    Revisit records have an empty payload; see ``resolve_revisits``. A corrupt package raises ``InvalidArchiveError``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for location, package_entries in itertools.groupby(
            entries, itemgetter("package")
        ):
            with ZipArchive(location) as package:
                for _, range_entries in itertools.groupby(
                    package_entries, itemgetter("stretch")
                ):
                    spans = [
                        (entry["offset"], entry["offset"] + entry["length"])
                        for entry in range_entries
                    ]
                    base_offset = spans[0][0]
                    content = package.read(
                        base_offset, max(end for _, end in spans) - base_offset
                    )
                    yield {
                        "record": [
                            parse_record(
                                content[start - base_offset : end - base_offset]
                            )
                            for start, end in spans
                        ]
                    }

    ranges = index.select(
        "package",
        F.expr(f"offset DIV {_READ_RANGE_BYTES}").alias("stretch"),
        "offset",
        "length",
    )
    num_partitions = choose_num_partitions(
        index.sparkSession,
        ranges.select(F.sum("length")).collect()[0][0] or 0,
        _TASK_BYTES,
    )
    partitioned = ranges.repartition(
        num_partitions, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return map_partitions(
        partitioned, read_partition, f"record struct<{RECORD_SCHEMA}>"
    ).select("record.*")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Join each revisit to its response to get ``columns`` and the response's ``page_id`` as ``refers_to``.

    These are null if the response is missing. ``records`` is scanned more than once, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    revisits = records.where(is_revisit).drop(*columns)
    resolved = skew_aware_join(
        revisits,
        responses.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
