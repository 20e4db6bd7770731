"""Derive metadata and plain-text records from WARC response records.

Each row holds one complete WARC record in the binary column ``record``. Derivation needs no shuffle, so it is
unaffected by host skew. Record ids are deterministic hashes, so a retried task writes identical bytes.
"""

import io
import json
import zlib
from collections.abc import Iterator
from itertools import batched
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, inline, length, substring

from staycast.llm.documents import limit_arrow_batch_bytes, nest_columns, unnest_columns
from staycast.llm.gzip_members import MEMBER_START, GzipMembers
from staycast.llm.html import parse_page
from staycast.llm.warc_records import (
    RECORD_END,
    Message,
    RecordError,
    decode_text,
    build_record,
    decode_body,
    digest,
    digest_matches,
    parse_record,
    split_records,
)

_TEXT_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "source_payload_digest",
    "problem",
)
_DERIVED_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
    )
)
_DERIVED_DDL = f"array<struct<{', '.join(f'{name}: string' for name in _TEXT_COLUMNS)}, record: binary>>"
_READ_SCHEMA = pa.schema(
    {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
)
_RECORDS_PER_BATCH = 256


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record from each response, plus a ``conversion`` record if it contains HTML or text.

    Both reference the response by id, URI and date, and each other as concurrent records. The metadata is JSON with
    all source WARC and HTTP headers, the digests and their verification results, and the page's title, links and meta
    tags. The conversion is all visible text in UTF-8. Rows have the new ``record`` and, for filtering, ``record_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``, ``source_payload_digest`` and ``problem``.

    A null or malformed record, or a response without an id, produces one ``rejected`` row. An undecodable body
    produces only metadata. These errors and digest mismatches are reported in ``problem``. An empty page produces
    an empty conversion. Other record types and empty input produce no rows, and duplicate responses produce duplicate
    records. Other input columns are copied to each derived row unless an output column has the same name.
    """
    limit_arrow_batch_bytes(records.sparkSession)

    @arrow_udf(_DERIVED_DDL)
    def derive_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            [_derive_from_record(source.as_py()) for source in sources], _DERIVED_TYPE
        )

    rows = nest_columns(records, source=col("record").cast("binary")).select(
        "row", inline(derive_udf("source"))
    )
    return unnest_columns(
        rows, {name: col(name) for name in (*_TEXT_COLUMNS, "record")}
    )


def _derive_from_record(data: bytes | None) -> list[dict]:
    try:
        source = parse_record(data)
    except RecordError as error:
        return [{"record_type": "rejected", "problem": str(error)}]
    if source.get("WARC-Type", "").lower() != "response":
        return []
    if not (source_id := source.get("WARC-Record-ID")):
        return [{"record_type": "rejected", "problem": "no WARC-Record-ID"}]

    metadata, text = _parse_response(source)
    blocks = {
        "metadata": (
            "application/json",
            json.dumps(metadata, separators=(",", ":")).encode(),
        )
    }
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )
    ids = {
        record_type: f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{source_id}#{record_type}')}>"
        for record_type in blocks
    }
    uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    derived = []
    for record_type, (content_type, block) in blocks.items():
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date,
            "WARC-Concurrent-To": next(
                (other_id for other_id in ids.values() if other_id != ids[record_type]),
                None,
            ),
            "WARC-Source-Block-Digest": metadata["block_digest"],
            "WARC-Source-Payload-Digest": metadata["payload_digest"],
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        digests = fields["WARC-Block-Digest"], metadata["payload_digest"]
        values = (
            record_type,
            ids[record_type],
            source_id,
            uri,
            *digests,
            "; ".join(metadata["problems"]) or None,
        )
        derived.append(
            dict(
                zip(_TEXT_COLUMNS, values, strict=True),
                record=build_record(fields.items(), block),
            )
        )
    return derived


def _parse_response(source: Message) -> tuple[dict, str | None]:
    """Return a response's metadata and its extracted text, if any."""
    metadata = {
        "warc_version": source.first_line,
        "warc_fields": source.fields,
        "problems": [],
    }
    payload, text = source, None
    try:
        if source.body.startswith(b"HTTP/"):
            payload = Message.parse(source.body)
            metadata |= {
                "http_status_line": payload.first_line,
                "http_fields": payload.fields,
            }
        body = decode_body(payload)
        content_type = payload.get("Content-Type", "").lower()
        if (
            "html" in content_type
            or not content_type
            and body.lstrip().startswith(b"<")
        ):
            text, metadata["html"] = parse_page(decode_text(body, content_type))
        elif content_type.startswith("text/plain"):
            text = decode_text(body, content_type)
    except RecordError as error:
        metadata["problems"].append(str(error))
    for part, content in (("block", source.body), ("payload", payload.body)):
        declared_digest = source.get(f"WARC-{part}-Digest")
        verified = digest_matches(declared_digest, content)
        metadata |= {
            f"{part}_length": len(content),
            f"{part}_digest": declared_digest or digest(content),
            f"{part}_verified": verified,
        }
        if verified is False:
            metadata["problems"].append(f"wrong {part} digest")
    return metadata, text


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the uncompressed or gzipped archives at ``path``, with their ``file`` and ``record_no``.

    Archives are not splittable without an index, so a task loads a whole file, which Spark limits to 2 GB. A corrupt
    or truncated gzip member yields a null record, which :func:`derive_records` rejects; later members are still read.
    """
    limit_arrow_batch_bytes(spark)

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for chunk in batched(
                    enumerate(_iter_archive_records(memoryview(content.as_buffer()))),
                    _RECORDS_PER_BATCH,
                ):
                    record_numbers, records = zip(*chunk, strict=True)
                    yield pa.record_batch(
                        [[file] * len(chunk), record_numbers, records],
                        schema=_READ_SCHEMA,
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        extract_records, "file string, record_no bigint, record binary"
    )


def _iter_archive_records(archive: memoryview) -> Iterator[bytes | None]:
    if not (member := MEMBER_START.match(archive)):
        yield from split_records(io.BufferedReader(pa.BufferReader(archive)))
    while member:
        members = GzipMembers(archive, member.start())
        try:
            yield from split_records(io.BufferedReader(members))
            return
        except zlib.error:
            yield None
            member = MEMBER_START.search(archive, members.member_start + 1)


def write_warc(
    records: DataFrame,
    path: str,
    records_per_file: int = 20_000,
    compression: str = "gzip",
) -> None:
    """Write non-null records to WARC files in the new directory ``path``, using Spark's usual commit protocol."""
    # The text writer passes bytes through unchanged and appends the separator, so strip the record terminator first.
    stripped_record = substring("record", 1, length("record") - len(RECORD_END)).cast(
        "string"
    )
    options = {
        "lineSep": RECORD_END.decode(),
        "maxRecordsPerFile": records_per_file,
        "compression": compression,
    }
    records.filter(col("record").isNotNull()).select(stripped_record).write.options(
        **options
    ).format("text").save(path)
