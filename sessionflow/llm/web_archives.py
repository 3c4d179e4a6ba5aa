"""WARC archives without repeated payloads.

Pages with equal payloads are found by shuffling only their headers (id, address,
digest). The page with the smallest id keeps its payload as a ``response`` record;
the others become ``revisit`` records that refer to it. Archives are written and read
by Spark, so they can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from sessionflow.runtime import materialize, ship_package, work_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"

RECORD = StructType([
    StructField("page_id", StringType()),
    StructField("url", StringType()),
    StructField("record_type", StringType()),
    StructField("payload_bytes", LongType()),
    StructField("payload_digest", StringType()),
    StructField("refers_to", StringType()),
    StructField("payload", BinaryType()),
])


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: every 5 hex digits are 4 characters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def resolve_revisits(pages: DataFrame, page_id: str, url: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest``, ``size`` of every page, with ``original`` (id, url) on revisits.

    Only payloads that occur twice or more enter the join, and only their headers
    are shuffled for it. Rows that are equal in id, address and payload are one
    original and its revisits.
    """
    rows = pages.select(
        F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload")
    ).withColumns({"digest": sha1_base32(F.col("payload").cast("binary")), "size": F.octet_length("payload").cast("long")})
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "url")
    shared = materialize(
        rows.where(F.col("size") >= min_bytes)
        .groupBy("digest", key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("digest").agg(F.min(F.struct("key", "n")).alias("first"), F.sum("n").alias("rows"))
        .where("rows > 1").drop("rows")
    )
    joined = rows.join(shared, "digest", "left").withColumn("is_first", F.col("first.key").eqNullSafe(key))
    original = F.struct(F.col("first.key.id").alias("id"), F.col("first.key.url").alias("url"))
    revisit = F.when(F.col("first").isNotNull() & ~F.col("is_first"), original)
    columns = ["id", "url", "payload", "digest", "size"]
    if shared.where("first.n > 1").isEmpty():
        return joined.select(*columns, revisit.alias("original"))
    repeated = F.col("is_first") & (F.col("first.n") > 1)
    copies = joined.where(repeated).groupBy("digest").agg(
        *(F.first(c).alias(c) for c in ("id", "url", "payload", "size")), F.first(original).alias("source"), F.count(F.lit(1)).alias("n")
    )
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return joined.where(~F.coalesce(repeated, F.lit(False))).select(*columns, revisit.alias("original")).unionByName(
        copies.select(*columns, F.when(F.col("copy") > 1, F.col("source")).alias("original"))
    )


def _headers(fields: dict[str, Column]) -> Column:
    """``Name: value`` lines; a null value leaves its line out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")) for name, value in fields.items()))


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_bytes: int = 0,
    records_per_file: int = 10_000,
    date: datetime | None = None,
) -> None:
    """Write one WARC/1.1 record per row of ``pages`` to gzip files in the new folder ``folder``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id (then address) is the response. Null payloads are empty, null ids
    and addresses leave their header out, other columns are not written. An empty
    table gives archives without records.
    """
    resolved = resolve_revisits(pages, page_id, url, payload, min_bytes)
    revisit = F.col("original").isNotNull()
    uri = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    address = lambda c: F.regexp_replace(c, r"\p{Cntrl}", " ")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("size").cast("string"), F.lit(LINE + LINE),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = _headers({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": uri(F.col("id")),
        "WARC-Date": F.lit(when),
        "WARC-Target-URI": address(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Refers-To": uri(F.col("original.id")),
        "WARC-Refers-To-Target-URI": address(F.col("original.url")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": length.cast("string"),
    })
    record = F.concat(F.lit(f"WARC/1.1{LINE}"), head, F.lit(LINE), http, F.when(revisit, "").otherwise(F.col("payload")))
    # A record ends with two line breaks, which the text writer puts after each row.
    resolved.select(record.alias("value")).write.options(
        lineSep=LINE + LINE, compression="gzip", maxRecordsPerFile=records_per_file
    ).text(folder)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def _row(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in record {headers.get('warc-record-id')}")
    page = lambda name: headers[name].removeprefix("<urn:page:").removesuffix(">") if name in headers else None
    return {
        "page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
        "payload_bytes": size, "payload_digest": digest, "refers_to": page("warc-refers-to"),
        "payload": payload if with_payload and not revisit else None,
    }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in ``folder``; every response payload is checked against its digest."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(RECORD)
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for headers, block in parse_records(io.BufferedReader(file, 1 << 20)):
                        rows.append(_row(headers, block, with_payload))
                        held += len(block) if with_payload else 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to new archives and list the records read back from them."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    folder = f"{work_dir(spark, 'archives')}/warc"
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder, with_payload=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
