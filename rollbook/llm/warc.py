"""Write WARC archives, make them splittable, and read them in parallel.

An archive gzipped as a single stream can only be read sequentially, by one task.
`normalise_archives` decompresses it once and rewrites each record as its own gzip member, with a
sidecar index of offsets. Any number of tasks then have random access to its records.

Tasks write to a hidden temporary file and rename it on completion. A retried task uses the same
final name, so readers never see a partial or duplicate file after an executor is lost.
"""

import datetime
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    lit,
    sha2,
    sort_array,
    unhex,
    when,
)

from rollbook.core import files
from rollbook.core.ordering import task_count
from rollbook.functions.columns import column, quotient
from rollbook.llm.blocks import Columns, map_batches, iter_text_blocks
from rollbook.llm.frames import (
    materialize_and_clean_shuffle,
    text_bytes,
    unique_column_name,
)
from rollbook.llm.warc_records import (
    PAGE_ID_FIELD,
    MalformedRecordError,
    Page,
    page_record,
    read_header,
    read_payload,
    record_slices,
)
from rollbook.sources.downloads import files_in
from rollbook.sources.unpack import resolve_file_system

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Below this payload size, a revisit record saves no space.
LEAST_REVISIT_BYTES = 100
GZIP_LEVEL = 1
UNKNOWN_DATE = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)

_INDEX = (
    "archive string, offset long, length long, record_type string, target_uri string"
)
_RANGE_BYTES = 1024 * 1024
_BUFFER_BYTES = 1024 * 1024
_GZIP_WINDOW = 31

# Maps `read_records` output columns to WARC header fields.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "page_id": PAGE_ID_FIELD.lower(),
}


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    fetched_at: datetime.datetime = UNKNOWN_DATE,
    level: int = GZIP_LEVEL,
) -> DataFrame:
    """Write one record per page to whole-file gzip archives, and return their `uri` and `records`.

    Payloads of at least `LEAST_REVISIT_BYTES` are deduplicated: the page with the lowest id becomes
    the response record and the rest become revisits. Null ids sort last, and ties are broken by
    URL. Rows equal in all three columns produce identical records. A null payload is written as
    empty, and a null URL as `about:blank`. Other columns are ignored. The folder must not already
    contain archives.
    """
    output_uri = _create_archive_folder(pages.sparkSession, folder)
    page_id = column(id_col).cast("long")
    url = column(url_col).cast("string")
    page = F.struct(
        page_id.isNull().alias("last"), page_id.alias("page_id"), url.alias("url")
    )
    payloads = pages.select(page.alias("page"), text_bytes(payload_col).alias("text"))
    payloads = payloads.withColumn("digest", unhex(sha2("text", 256)))
    originals = (
        payloads.where(F.length("text") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = when(col("original") != col("page"), col("original")).alias("original")
    records = payloads.join(
        materialize_and_clean_shuffle(originals), "digest", "left"
    ).select("page", original, "text")
    date = f"{fetched_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_partition, output_uri, date, level)
    return materialize_and_clean_shuffle(
        map_batches(records, "uri string, records long", write)
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `uri` of every archive in a folder."""
    return files_in(spark, folder, ARCHIVE_SUFFIX).select("uri")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = GZIP_LEVEL
) -> DataFrame:
    """Rewrite the gzipped archive at each `uri` with one member per record and a sidecar index.

    Returns each `source`, its new `uri`, the number of `records`, and an error message in `problem`
    if it could not be fully read. Records before the error are kept. The source's gzip member
    boundaries do not matter, and memory use is independent of its size. Null and duplicate URIs are
    skipped. The folder must not already contain archives.
    """
    spark = archives.sparkSession
    output_uri = _create_archive_folder(spark, folder)

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for source in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            yield {
                name: [value]
                for name, value in _normalise_archive(source, output_uri, level).items()
            }

    sources = archives.select("uri").dropna().distinct().repartition(task_count(spark))
    schema = "source string, uri string, records long, problem string"
    return materialize_and_clean_shuffle(
        map_batches(sources, schema, normalise_partition)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: `uri`, `offset`, `length`, `record_type`, `target_uri`."""
    entries = spark.read.json(
        folder, _INDEX, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    uri = concat(lit(f"{files.qualified_uri(spark, folder)}/"), "archive")
    return entries.select(uri.alias("uri"), *entries.columns[1:])


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for the given `read_index` rows, splitting archives by byte range.

    Returns `uri`, `offset`, `record_type`, `record_id`, `target_uri`, `date`, `refers_to`,
    `stated_digest`, `page_id` and `payload`. The payload is empty for revisit records.
    """
    ranges = (
        index.withColumn("range", quotient(col("offset"), _RANGE_BYTES))
        .repartition(task_count(index.sparkSession), "uri", "range")
        .groupBy("uri", "range")
        .agg(sort_array(collect_list(array("offset", "length"))).alias("members"))
    )
    header_schema = ", ".join(f"{name} string" for name in _FIELDS)
    records = map_batches(
        ranges,
        f"uri string, offset long, {header_schema}, payload binary",
        _read_ranges,
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *names: str) -> DataFrame:
    """Add an `original` struct with the named columns of the response that stores each payload.

    Non-revisit records resolve to themselves. A revisit resolves to null if its response is not in
    `records`. The input is scanned twice.
    """
    temp_col = unique_column_name(records, "_found")
    responses = records.where(col("record_type") == "response")
    by_id = responses.groupBy(col("record_id").alias("refers_to"))
    originals = materialize_and_clean_shuffle(
        by_id.agg(F.min(F.struct(*names)).alias(temp_col))
    )
    joined = records.join(originals, "refers_to", "left")
    is_revisit = col("record_type") == "revisit"
    original = when(is_revisit, col(temp_col)).otherwise(F.struct(*names))
    return joined.withColumn("original", original).drop(temp_col)


def _create_archive_folder(spark: SparkSession, folder: str) -> str:
    uri = files.qualified_uri(spark, folder)
    fs, path = resolve_file_system(uri)
    fs.create_dir(path)
    if any(
        file.path.endswith(ARCHIVE_SUFFIX)
        for file in fs.get_file_info(FileSelector(path))
    ):
        raise FileExistsError(f"{folder} holds archives already")
    return uri


@contextmanager
def _published(folder: str, name: str) -> Iterator[BinaryIO]:
    """Open a temporary file and rename it to `name` only if the `with` block succeeds."""
    fs, path = resolve_file_system(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")


def _write_partition(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def to_page(struct: dict | None) -> Page | None:
        return struct and Page(struct["page_id"], struct["url"])

    rows = (row for block in iter_text_blocks(batches) for row in block.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():05}{ARCHIVE_SUFFIX}"
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    with _published(folder, name) as file:
        for num_records, row in enumerate(chain([first_row], rows), start=1):
            record = page_record(
                to_page(row["page"]), row["text"], date, to_page(row["original"])
            )
            file.write(compressor.compress(record))
        file.write(compressor.flush())
    yield {"uri": [f"{folder}/{name}"], "records": [num_records]}


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    name = hashlib.sha256(source.encode()).hexdigest()[:32] + ARCHIVE_SUFFIX
    fs, path = resolve_file_system(source)
    offset, num_records, error_message = 0, 0, None
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        _published(folder, name + INDEX_SUFFIX) as index,
        _published(folder, name) as archive,
    ):
        stream = gzip.GzipFile(fileobj=compressed, mode="rb")
        try:
            while header := read_header(stream):
                compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
                member = b"".join(
                    map(compressor.compress, record_slices(stream, *header))
                )
                length = archive.write(member + compressor.flush())
                entry = {"archive": name, "offset": offset, "length": length}
                entry |= {
                    key: header[1].get(_FIELDS[key])
                    for key in ("record_type", "target_uri")
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset, num_records = offset + length, num_records + 1
        except (MalformedRecordError, gzip.BadGzipFile, zlib.error, EOFError) as error:
            error_message = str(error)
    return {
        "source": source,
        "uri": f"{folder}/{name}",
        "records": num_records,
        "problem": error_message,
    }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        members = byte_range["members"]
        fs, path = resolve_file_system(byte_range["uri"])
        start = members[0][0]
        with fs.open_input_file(path) as file:
            compressed = memoryview(file.read_at(sum(members[-1]) - start, start))

        headers, payloads = [], []
        for offset, length in members:
            record = io.BytesIO(
                zlib.decompress(compressed[offset - start :][:length], _GZIP_WINDOW)
            )
            headers.append(fields := read_header(record)[1])
            payloads.append(read_payload(record, fields))
        yield {
            "uri": [byte_range["uri"]] * len(members),
            "offset": [offset for offset, _ in members],
            **{
                name: [fields.get(key) for fields in headers]
                for name, key in _FIELDS.items()
            },
            "payload": payloads,
        }
