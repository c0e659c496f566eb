"""Write web pages as WARC 1.1 archives and read archives back, including corrupt ones."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import stored, text_or_empty
from tillhouse.llm.warc_salvage import salvage_records
from tillhouse.llm.workers import SLICE_BYTES, prepare_workers
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.location import Location, to_arrow_uri
from tillhouse.sources.scratch import Scratch

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    gzip: bool = True,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the files written.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes a
    response record and the others become revisit records. A null `html` is written as an empty payload, a null
    `url` as `about:blank`, and a null id sorts lowest. Duplicate rows produce identical records, and other columns
    are ignored. Each task writes one file, with one gzip member per record, and moves it into place once it is
    complete, so a retried task overwrites its own output.
    """
    target = Location(pages_df.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    records_df = _build_records(
        pages_df, fetched_at or datetime.now(timezone.utc), min_revisit_bytes
    )
    prepare_workers(pages_df.sparkSession)
    with Scratch(target / ".writing") as staging:
        target_uri = target.arrow_uri
        staging_uri = staging.folder.arrow_uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, temp_path = FileSystem.from_uri(f"{staging_uri}/{uuid4().hex}")
            file_name = f"part-{TaskContext.get().partitionId():06}.warc{'.gz' * gzip}"
            record_count = 0
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                for batch in batches:
                    record_count += batch.num_rows
                    for record in batch["record"]:
                        stream.write(
                            zlib.compress(record.as_buffer(), 3, wbits=31)
                            if gzip
                            else record.as_buffer()
                        )
            if record_count:
                file_system.move(
                    temp_path, FileSystem.from_uri(f"{target_uri}/{file_name}")[1]
                )
                yield pa.record_batch({"file": [file_name], "records": [record_count]})

        return stored(
            records_df.mapInArrow(write_partition, "file string, records long")
        )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read every intact record and every gap (unreadable byte range) in `*.warc` and `*.warc.gz` files under `path`.

    Each row has the `file`, `offset` and `length` of its byte range. A record also has `headers` with lowercase
    names, a `payload` and, if it wraps an HTTP message, an `http_head`. A gap has only the `problem` found at its
    start. Records and gaps together cover each file, so the gaps serve as the quarantine log. Files are distributed
    across tasks and streamed. A gzip member can be any size, and its records and gaps share its byte range. A
    single record larger than `max_record_bytes` is also reported as a gap.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for file_uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            file_system, file_path = FileSystem.from_uri(to_arrow_uri(file_uri))
            with file_system.open_input_file(file_path) as archive:
                for entry in salvage_records(archive, max_record_bytes):
                    entries.append({"file": file_uri, **entry._asdict()})
                    buffered_bytes += 1024 + len(entry.payload or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    prepare_workers(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(path).select(col("_metadata.file_path").alias("file"))
    return files_df.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def require_intact(entries_df: DataFrame) -> DataFrame:
    """Return the entries with a lazy check that fails the job when `headers` is evaluated for a gap."""
    message = format_string("%s has a gap at byte %d: %s", "file", "offset", "problem")
    headers = when(isnull("problem"), col("headers")).otherwise(raise_error(message))
    return entries_df.withColumn("headers", headers)


def build_page_index(entries_df: DataFrame) -> DataFrame:
    """Return the `page_id`, full payload size, payload SHA-1 and record type of each response or revisit record.

    A revisit takes its size and digest from the response it `refers_to`; both are null if that record is missing.
    """
    headers = col("headers")
    records_df = entries_df.where(
        headers["warc-type"].isin("response", "revisit")
    ).select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "original"
        ),
    )
    records_df = stored(records_df)
    responses_df = records_df.where("record_type = 'response'")
    originals_df = (
        responses_df.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .dropDuplicates(["original"])
    )
    revisits_df = records_df.where("record_type = 'revisit'").select(
        "page_id", "record_type", "original"
    )
    return responses_df.unionByName(
        skew_safe_join(revisits_df, originals_df, "original"), allowMissingColumns=True
    ).drop("original")


def _build_records(
    pages_df: DataFrame, fetched_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Serialize pages as WARC records. Groups by digest, not payload, and joins back only duplicated digests."""
    payload = text_or_empty("html").cast("binary")
    uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    page = struct(col("page_id").alias("id"), uri.alias("uri"))
    captures_df = pages_df.select(
        page.alias("page"), payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals_df = (
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )

    def build_record_id(page_col: str) -> Column:
        digest = md5(concat_ws(" ", f"{page_col}.id", f"{page_col}.uri", "digest"))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = coalesce(col("page") < col("original"), lit(False))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    warc_date = lit(fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("page.uri"),
        "WARC-Page-ID": col("page.id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1("block")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block").cast("string"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value) for name, value in header_fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    terminator = lit(b"\r\n\r\n")
    captures_df = skew_safe_join(
        captures_df, stored(originals_df), "digest"
    ).withColumn("block", block)
    return captures_df.select(
        concat(warc_header, terminator, "block", terminator).alias("record")
    )
