"""Web archive (WARC) files: written by Spark's text writer, read by a data source.

The reader hands out whole files to tasks. It parses the headers of a record first and
jumps over records that the query's filters on header columns exclude, and over
payloads nobody asked for.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith

from plandelta.session import checkpoint_dir

COLUMNS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", payload_length long, payload binary"
ARROW = pa.schema([*((c, pa.string()) for c in COLUMNS), ("payload_length", pa.int64()), ("payload", pa.binary())])
BATCH_BYTES, BATCH_ROWS = 1 << 23, 5000
CRLF = "\r\n"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as web archives write it."""
    def four(i: int) -> Column:  # five hexadecimal digits are four of base 32
        return F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0")

    return F.translate(F.concat(*map(four, range(8))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes`` the one with the largest id stands for
    the others, which get its id in ``refers_to``; it is null for all that are stored themselves, and
    for copies none of which has an id. A null payload counts as empty. Rows that repeat the largest id are all
    stored. Columns of those two names are replaced.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    known = pages.drop("digest", "refers_to").withColumn("digest", sha1_base32(payload))
    latest = (known.where(F.octet_length(payload) >= min_bytes).groupBy("digest").agg(F.max(id_col).alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    itself = F.col(id_col).eqNullSafe(F.col("refers_to"))
    return known.join(latest, "digest", "left").withColumn("refers_to", F.when(~itself, F.col("refers_to")))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of a table with ``digest`` and ``refers_to``, gzipped.

    Rows that refer to another become revisit records: headers alone, the payload is that of the
    record they name. Record ids are made from ``id_col``.
    """
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def urn(key: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))

    payload, revisit = F.coalesce(F.col(payload_col), F.lit("")), F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(payload))
    record = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn(F.col(id_col)), F.lit("<urn:page:>"))),
        line("WARC-Target-URI", F.regexp_replace(url_col, r"[\x00-\x20]", "%20")), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Refers-To", urn(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"), line("Content-Length", F.octet_length(block).cast("string")), F.lit(""), block)
    # records end with two line breaks, which the writer puts between lines
    pages.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payload", "true").lower() == "true"
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take filters on header columns; Spark applies the others."""
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)) and one.attribute[0] in COLUMNS:
                self.tests.append(one)
            else:
                yield one

    def partitions(self) -> list[WarcFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        files = store.get_file_info(fs.FileSelector(root, recursive=True)) if found.type == fs.FileType.Directory else [found]
        return [WarcFile(f.path) for f in files if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def _wanted(self, row: dict[str, str | None]) -> bool:
        for test in self.tests:
            value = row[test.attribute[0]]
            if value is None or isinstance(test, EqualTo) and value != test.value or isinstance(test, In) and value not in test.value \
                    or isinstance(test, StringStartsWith) and not value.startswith(test.value):
                return False
        return True

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no files
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            rows, load = [], 0
            for row in self._records(file):
                rows.append(row)
                load += len(row["payload"] or b"")
                if load >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, load = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, ARROW)

    def _records(self, file) -> Iterator[dict]:
        while first := file.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"no WARC record: {first[:40]!r}")
            headers, _ = _headers(file)
            length = int(headers["content-length"])
            row = {column: headers.get(name) for column, name in COLUMNS.items()}
            if not self._wanted(row):
                file.seek(length, io.SEEK_CUR)
                continue
            row |= {"payload_length": length, "payload": None}
            if headers.get("content-type", "").startswith("application/http"):
                status = file.readline()
                http, used = _headers(file)
                rest = length - len(status) - used
                row["payload_length"] = int(http.get("content-length", rest))
            else:
                rest = length
            if self.payloads:
                row["payload"] = file.read(rest)
            else:
                file.seek(rest, io.SEEK_CUR)
            yield row


def _headers(file) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, and the bytes they took."""
    headers, size = {}, 0
    while line := file.readline():
        size += len(line)
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not line.strip():
            break
        if colon:
            headers[name.strip().lower()] = value.strip()
    return headers, size


class WarcSource(DataSource):
    """``spark.read.format("warc")``: options ``path`` (file or folder) and ``payload`` (false leaves it null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``. Registers the format and lets Spark push filters down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages_job(spark, data_dir: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_warc(with_revisits(pages), path)
    key = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_warc(spark, path, payload=False).select(
        key("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", key("refers_to").alias("refers_to"))
