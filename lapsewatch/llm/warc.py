"""Write web pages to WARC archives and read them back, one file per task.

Tasks stream files through Arrow file systems, so archives can be stored on a shared mount, HDFS, S3 or GCS.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.frames import (
    lookup_as_struct,
    nulls_last_key,
    record,
    salt,
    salted_join,
)
from lapsewatch.llm.warc_records import Record, sha1_base32, encode_record, read_records
from lapsewatch.sources.storage import list_names, qualified_path, write_text

MAX_RECORD_BYTES = 1 << 30
RECORD_SCHEMA = (
    "file string, offset long, record_id string, record_type string, url string, page_id long, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, fields map<string, string>, problem string"
)

_BATCH_BYTES = 4 << 20
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisit records, which reference it and store no payload. Rows tied for the smallest id are all
    responses, and null ids sort last. Null html becomes an empty payload and a null url becomes ``about:blank``.
    Payloads are never truncated. Extra columns are ignored, and empty input produces a directory with no archives.

    Each task writes to a temporary file and renames it on completion, so failed or retried tasks leave no partial or
    duplicate archives. The ``_SUCCESS`` marker is written last.
    """
    spark = pages.sparkSession
    path = qualified_path(spark, path)
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        yield pa.record_batch({"records": [_write_archive(rows, path, warc_date)]})

    partition_counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
    write_text(spark, f"{path}/_SUCCESS", "")
    return record_count


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read records from the ``.warc.gz`` files at ``path``, validating their framing and digests.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for revisit records, whose
    own ``payload`` is null. If ``payloads`` is false, payloads are validated but not returned. In ``strict`` mode an
    invalid record fails the job; otherwise it is returned with the error in ``problem`` and reading continues. A
    directory with no archives returns no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, fs_path = _resolve_filesystem(file)
            with io.BufferedReader(
                file_system.open_input_file(fs_path), 1 << 20
            ) as stream:
                for rec in read_records(stream, max_record_bytes):
                    if rec.problem and strict:
                        raise ValueError(f"{file} at byte {rec.offset}: {rec.problem}")
                    rows.append(
                        {
                            **_record_to_row(rec),
                            "file": file,
                            "payload": rec.payload if payloads else None,
                        }
                    )
                    buffered_bytes += len(rows[-1]["payload"] or b"") + 2048
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each response and revisit. Unmatched revisits have null html."""
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").select(
        "page_id", "url", "offset", "payload_digest"
    )
    unique_payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved_revisits = salted_join(
        revisits, unique_payloads, "payload_digest", "offset", "left"
    )
    columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    return responses.select(columns).union(resolved_revisits.select(columns))


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical page as ``first`` to pages with duplicate payloads. Groups by digest, not by full payload."""
    page_id, url = F.col("page_id"), F.col("url")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = pages.select(page_id.cast("long"), url.cast("string"), payload)
    digest = F.unhex(F.sha2("payload", 256))
    salt_col = salt(df, page_id, url)
    canonical_page = F.min(
        record(place=nulls_last_key(page_id), page_id=page_id, url=url)
    ).dropFields("place")
    revisit_targets = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(digest.alias("digest"))
        .agg(
            canonical_page.alias("first"),
            F.count("*").alias("pages"),
            F.collect_set(salt_col).alias("salts"),
        )
        .where(F.col("pages") > 1)
        .select("digest", "first", F.explode("salts").alias("salt"))
        .select(F.struct("digest", "salt").alias("key"), "first")
    )
    joined = lookup_as_struct(
        df, record(digest=digest, salt=salt_col), revisit_targets, "shared", "left"
    )
    return joined.select(*df.columns, "shared.first")


def _write_archive(rows: Iterator[dict], output_dir: str, warc_date: str) -> int:
    if (first_row := next(rows, None)) is None:
        return 0
    task_context = TaskContext.get()
    file_system, fs_path = _resolve_filesystem(output_dir)
    file_name = f"part-{task_context.partitionId():06d}.warc.gz"
    temp_path = f"{fs_path}/_{file_name}.{task_context.taskAttemptId()}.open"
    file_system.create_dir(fs_path)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record_count, row in enumerate(chain([first_row], rows), start=1):
            stream.write(_encode_page(row, warc_date))
    file_system.move(temp_path, f"{fs_path}/{file_name}")
    return record_count


def _encode_page(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    canonical_page = page["first"]
    digest = sha1_base32(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if canonical_page is None or canonical_page["page_id"] == page["page_id"]:
        return encode_record(fields, http_head.encode() + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(canonical_page, digest, warc_date),
        "WARC-Refers-To-Target-URI": _target_uri(canonical_page),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": canonical_page["page_id"],
        "Payload-Length": len(payload),
    }
    return encode_record(fields | revisit_fields, http_head.encode())


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URL_PUNCTUATION)


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    capture_key = f"{_target_uri(page)} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _record_to_row(rec: Record) -> dict:
    fields, payload = rec.fields, rec.payload

    def parse_int_field(name: str) -> int | None:
        return (
            int(fields[name])
            if fields.get(name, "").removeprefix("-").isdecimal()
            else None
        )

    declared_digest = (
        fields.get("warc-payload-digest", "").partition(":")[2].upper() or None
    )
    return {
        "offset": rec.offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int_field("page-id"),
        "refers_to": parse_int_field("refers-to-page-id"),
        "payload_bytes": (
            parse_int_field("payload-length") if payload is None else len(payload)
        ),
        "payload_digest": declared_digest if payload is None else sha1_base32(payload),
        "fields": fields,
        "problem": rec.problem,
    }


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    uri = urlsplit(quote(path, "/:@"))
    return pyarrow.fs.FileSystem.from_uri(
        uri._replace(scheme=uri.scheme.replace("s3a", "s3")).geturl()
    )
