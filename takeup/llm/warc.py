"""Web archives: write pages as WARC files, read records, and group them into captures."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.llm import storage
from takeup.llm.batches import BATCH_BYTES, Batches, map_batches
from takeup.llm.components import connected_components
from takeup.llm.warc_records import (
    decode_records,
    encode_record,
    sha1_base32,
    split_http,
)
from takeup.operators.joins import LookupTable
from takeup.sources import files
from takeup.sources.scratch import materialize

ARCHIVE_BYTES = 256 << 20
RECORDS_PER_ROW = 1_000
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URL = "about:blank"

_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")
_RESPONSE, _REQUEST, _METADATA = range(3)

_TEXT_FIELDS = [
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "refers_to",
    "concurrent_to",
    "content_type",
    "head",
]
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TEXT_FIELDS, "payload_digest"], pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = ", ".join(
    f"{field.name} {field.type}".replace("int64", "long") for field in _RECORD_SCHEMA
)


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _record_ids(page_id: int | None, url: str | None, content_hash: bytes) -> list[str]:
    """Return a page's response, request and metadata UUIDs. They are deterministic, so any task can reference them."""
    digest = hashlib.sha256(repr((page_id, url)).encode() + content_hash).hexdigest()
    prefix = f"<urn:uuid:{digest[:8]}-{digest[8:12]}-8{digest[13:16]}-8{digest[17:20]}-{digest[20:31]}"
    return [f"{prefix}{suffix}>" for suffix in (_RESPONSE, _REQUEST, _METADATA)]


def _encode_capture(
    page_id,
    url,
    payload,
    content_hash,
    is_revisit,
    original_id,
    original_url,
    date: str,
) -> bytes:
    ids = _record_ids(page_id, url, content_hash)
    target = _encode_target_uri(url)
    host, path = _HOST_AND_PATH.match(target).groups("")

    def build_record(
        warc_type: str,
        index: int,
        content_type: str,
        block: bytes,
        headers: dict[str, str],
    ) -> bytes:
        common = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[index],
            "WARC-Date": date,
            "WARC-Target-URI": target,
        }
        return encode_record({**common, **headers, "Content-Type": content_type}, block)

    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    metadata_fields = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    warc_headers = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    link = {"WARC-Concurrent-To": ids[_RESPONSE]}
    if is_revisit:
        warc_headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = _record_ids(
            original_id, original_url, content_hash
        )[_RESPONSE]
        (
            warc_headers["WARC-Refers-To-Target-URI"],
            warc_headers["WARC-Refers-To-Date"],
        ) = (_encode_target_uri(original_url), date)
    warc_type, body = ("revisit", b"") if is_revisit else ("response", payload)
    return (
        build_record(
            "request", _REQUEST, "application/http; msgtype=request", request, link
        )
        + build_record(
            warc_type,
            _RESPONSE,
            "application/http; msgtype=response",
            response + body,
            warc_headers,
        )
        + build_record(
            "metadata", _METADATA, "application/warc-fields", metadata_fields, link
        )
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files in a new or empty folder. Returns the file count.

    Each page becomes a request, a response with the UTF-8 HTML as its payload, and a metadata record with its id.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id keeps the payload,
    and the others get a revisit record instead of a response. Only digests are shuffled to find duplicates.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and header-unsafe characters are
    percent-encoded. Null ids rank lowest and are not recorded, and ties on id are broken by URL. Duplicate rows
    produce identical records. Extra columns are ignored.
    """
    folder = storage.create_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.col("url").cast("string").alias("url"),
    )
    hashed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )

    by_content = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    flagged_pages = (
        LookupTable.of(originals)
        .attach(hashed, ["content"], "left")
        .selectExpr(
            "page.*",
            "payload",
            "content",
            "page != original AS revisits",
            "original.id AS its_id",
            "original.url its_url",
        )
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        captures = (_encode_capture(*row, date) for row in rows)
        for file_index, first in enumerate(captures):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with storage.atomic_output(f"{folder}/{name}") as out:
                for capture in itertools.chain([first], captures):
                    out.write(capture)
                    if out.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [name]})

    return map_batches(flagged_pages, write_partition, "archive string").count()


def _read_archive(uri: str, payloads: bool) -> Iterator[tuple]:
    with storage.open_input(uri) as source:
        is_gzipped = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        source.seek(0)
        records = decode_records(
            pa.CompressedInputStream(source, "gzip") if is_gzipped else source
        )
        try:
            for headers, block in records:
                content_type, head = headers.get("content-type", ""), None
                if content_type.startswith("application/http"):
                    head, block = split_http(block)
                elif content_type.startswith("application/warc-fields"):
                    head, block = block.decode(errors="replace"), b""
                header_names = (
                    "record-id",
                    "type",
                    "target-uri",
                    "date",
                    "refers-to",
                    "concurrent-to",
                )
                fields = [headers.get(f"warc-{name}") for name in header_names]
                yield *fields, content_type, head, sha1_base32(block), len(block), (
                    block if payloads else None
                )
        except (ValueError, OSError) as error:
            raise ValueError(f"broken archive {uri}: {error}") from error


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped archives from a file, folder or glob, with one row per record and one task per file.

    The columns are ``record_id``, ``record_type``, ``target_uri``, ``date``, ``refers_to``, ``concurrent_to``
    (an array), ``content_type`` and ``head`` (the HTTP headers or a metadata record's fields), plus
    ``payload_digest``, ``payload_bytes`` and ``payload`` for the bytes after the head. ``payloads=False``
    leaves ``payload`` null. Missing headers are null, and a corrupt archive raises an error naming the file.
    """
    archives = [
        file.path
        for file in files.list_data_files(
            spark, files.require(spark, path, "web archive")
        )
    ]
    archives_broadcast = spark.sparkContext.broadcast(archives)

    def batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        buffer, n_bytes = [], 0
        for row in rows:
            buffer.append(row)
            n_bytes += 1_024 + len(row[-1] or b"")
            if n_bytes >= BATCH_BYTES:
                yield buffer
                buffer, n_bytes = [], 0
        if buffer:
            yield buffer

    def read_partition(batches: Batches) -> Batches:
        for file_index in (
            file_index for batch in batches for file_index in batch["id"].to_pylist()
        ):
            for rows in batch_rows(
                _read_archive(archives_broadcast.value[file_index], payloads)
            ):
                yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    records = map_batches(
        spark.range(len(archives), numPartitions=max(1, len(archives))),
        read_partition,
        _RECORD_DDL,
    )
    links = F.coalesce(F.split("concurrent_to", " "), F.array().cast("array<string>"))
    return records.withColumns(
        {"date": F.try_to_timestamp("date"), "concurrent_to": links}
    )


def _first_record_of_type(*types: str) -> Column:
    return F.get(
        F.filter("records", lambda record: record["record_type"].isin(*types)), 0
    )


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group rows from :func:`read_records` by their concurrent-to links, into one nested row per capture.

    Links are undirected and transitive, and can span files. The columns are ``capture_id`` (the smallest record id
    involved), ``part``, the structs ``request`` and ``response`` (which may be a revisit or a resource), and the
    arrays ``metadata`` and ``other_records``. If there are several requests or responses, the one with the
    smallest id populates the struct and the rest go to ``other_records``.

    An unlinked record forms its own capture, with nulls for the missing records, and a record without an id is
    keyed by its content hash. Only exact duplicates are dropped. A capture with more than
    ``records_per_row`` records is split across several rows, numbered from 0 in ``part``.
    """
    record_struct = F.struct(*_RECORD_SCHEMA.names)
    node = F.coalesce("record_id", F.sha2(F.to_json(record_struct), 256))
    records = materialize(records.select(node.alias("node"), *_RECORD_SCHEMA.names))
    components = connected_components(
        records.select("node", F.explode("concurrent_to"))
    )
    part_counts = components.table.groupBy("root").agg(
        F.ceil((F.count("*") + 1) / records_per_row).alias("n_parts")
    )

    with_root = components.attach(records, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_part_count = LookupTable.of(part_counts.filter("n_parts > 1")).attach(
        with_root, ["root"], "left"
    )
    part = F.coalesce(F.pmod(F.xxhash64("node"), "n_parts"), F.lit(0))
    grouped = with_part_count.groupBy(
        F.col("root").alias("capture_id"), part.alias("part")
    ).agg(F.sort_array(F.collect_set(record_struct)).alias("records"))
    captures = grouped.select(
        "*",
        _first_record_of_type("request").alias("request"),
        _first_record_of_type("response", "revisit", "resource").alias("response"),
        F.filter("records", lambda record: record["record_type"] == "metadata").alias(
            "metadata"
        ),
    )

    def is_other_record(record: Column) -> Column:
        is_primary = record.eqNullSafe(F.col("request")) | record.eqNullSafe(
            F.col("response")
        )
        return ~(record["record_type"].eqNullSafe("metadata") | is_primary)

    return captures.withColumn(
        "other_records", F.filter("records", is_other_record)
    ).drop("records")


def list_pages(captures: DataFrame) -> DataFrame:
    """Return one row per capture that has a response, resolving revisits to the original response's payload.

    The columns are ``page_id`` (from the metadata), ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the original's page id), ``url``, the request ``method``, the HTTP ``status`` and
    ``payload``. A revisit's payload columns are null if the response it references is not in ``captures``.
    """
    metadata_fields = F.array_join("metadata.head", "\n")
    pages = captures.filter("response IS NOT NULL").select(
        F.regexp_extract(metadata_fields, r"(?m)^page-id: *(-?\d+)", 1)
        .try_cast("long")
        .alias("page_id"),
        F.substring_index("request.head", " ", 1).alias("method"),
        F.regexp_extract("response.head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        "response.*",
    )
    pages = materialize(pages.drop("date", "concurrent_to", "content_type", "head"))
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    referenced_ids = (
        pages.filter("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    referenced_pages = pages.filter("record_type != 'revisit'").join(
        referenced_ids, "record_id", "semi"
    )
    originals = referenced_pages.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max(F.struct("page_id", *payload_cols)).alias("original")
    )
    resolved = LookupTable.of(originals).attach(pages, ["refers_to"], "left")
    size, digest, payload = (
        f"IF(record_type = 'revisit', original.{name}, {name}) AS {name}"
        for name in payload_cols
    )
    return resolved.selectExpr(
        "page_id",
        size,
        digest,
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "target_uri AS url",
        "method",
        "status",
        payload,
    )
