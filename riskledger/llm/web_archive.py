"""Web archives: write captures as WARC records, read them back as one row a capture.

Every capture has a response (or, for content already archived, a revisit), a
request and a metadata record. The latter two name the first through
WARC-Concurrent-To, and that identifier brings a transaction together again
wherever its records lie.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskledger.llm.common import read_table, ship_package
from riskledger.session import new_run_dir

REVISIT_BYTES = 1000
CAPTURES_PER_FILE = 2000
NEWLINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                     ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("content", pa.binary())])


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages with digest, payload_bytes, record_id and refers_to.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest page_id is the response that the others refer to.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    narrow = pages.where(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "digest")
    first = (narrow.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.min("page_id").alias("last_id"))
             .where("first_id <> last_id").select("digest", "first_id"))
    later = (narrow.join(first, "digest").where("page_id <> first_id").distinct()
             .select("page_id", "digest", record_id(F.col("first_id"), F.col("digest")).alias("refers_to")))
    return (pages.join(later, ["page_id", "digest"], "left")
            .withColumn("record_id", record_id(F.col("page_id"), F.col("digest"))))


def record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest)


def _record(kind: str, record: Column, headers: list[Column], content: Column) -> Column:
    """One WARC record up to, but without, the two line ends that close it."""
    fixed = F.concat(F.lit(f"WARC/1.0{NEWLINE}WARC-Type: {kind}{NEWLINE}WARC-Record-ID: <"), record,
                     F.lit(f">{NEWLINE}"))
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit(NEWLINE * 2))
    return F.concat(fixed, *headers, length, content)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the rows of ``mark_revisits`` as gzipped WARC files below ``path``.

    ``date`` is the time of the crawl that the records state. Control
    characters, which a header can't hold, are left out of URLs.
    """
    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE)), F.lit(""))

    main = F.col("record_id")
    uri = F.regexp_replace("url", r"[\x00-\x1f\x7f]", "")
    common = [header("WARC-Date", F.lit(date)), header("WARC-Target-URI", uri)]
    to_main = header("WARC-Concurrent-To", F.concat(F.lit("<"), main, F.lit(">")))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEWLINE}Content-Type: text/html; charset=utf-8{NEWLINE}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(NEWLINE * 2))
    as_http = header("Content-Type", F.lit("application/http"))
    response = _record("response", main, [*common, digest, as_http], F.concat(http, "html"))
    revisit = _record("revisit", main, [*common, digest, as_http, header("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                        header("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">")))], http)
    request = _record("request", F.concat(main, F.lit(":request")), [*common, to_main, as_http],
                      F.concat(F.lit("GET "), F.coalesce(uri, F.lit("")), F.lit(f" HTTP/1.1{NEWLINE * 2}")))
    metadata = _record("metadata", F.concat(main, F.lit(":metadata")),
                       [*common, to_main, header("Content-Type", F.lit("application/warc-fields"))],
                       header("page", F.col("page_id").cast("string")))
    records = F.concat_ws(NEWLINE * 2, F.when(F.col("refers_to").isNull(), response).otherwise(revisit),
                          request, metadata)
    # the line separator closes the last record of each row
    (pages.select(records.alias("value")).write.option("lineSep", NEWLINE * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(data: bytes, with_content: bool) -> Iterator[tuple]:
    """The records of one archive, plain or gzipped. Reading ends at a record that is cut off, which is left out."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data))
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        block = stream.read(size := int(head.get("content-length") or 0))
        if len(block) < size:
            return
        kind, content, payload = head.get("warc-type"), block, size
        if head.get("content-type", "").startswith("application/http"):
            http, _, content = block.partition(b"\r\n\r\n")
            payload = len(content)
            if kind == "revisit":  # the stored head tells the size of the payload that isn't stored again
                lengths = [x.partition(b":")[2] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                payload = int(lengths[0]) if lengths else None
        name = {k: head[h].strip("<>") if h in head else None for k, h in
                (("id", "warc-record-id"), ("with", "warc-concurrent-to"), ("to", "warc-refers-to"))}
        yield (name["id"], kind, name["with"], name["to"], head.get("warc-target-uri"),
               head.get("warc-payload-digest", "").removeprefix("sha1:") or None, payload,
               content if with_content or kind == "metadata" else None)


def read_archives(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """One row for every record of the archives below ``path``.

    A file is read by one task and must fit into its memory. Without
    ``with_content`` only metadata records carry their content.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(data.as_py(), with_content):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > 8_000_000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), RECORDS.types)], schema=RECORDS)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), RECORDS.types)], schema=RECORDS)

    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(records, from_arrow_schema(RECORDS))


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row a capture: record_id, response, request, metadata.

    ``response`` is the response or revisit record, ``request`` and
    ``metadata`` the ones that name it through concurrent_to; a part that
    the archives lack is null. Where an identifier occurs more than once,
    its records are matched up in the order of their URLs.
    """
    row = F.struct("target_uri", *[c for c in records.columns if c != "target_uri"])
    main = F.col("type").isin("response", "revisit")

    def part(wanted: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(wanted, row)))

    grouped = (records.where(main | F.col("type").isin("request", "metadata"))
               .groupBy(F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("record_id"))
               .agg(part(main).alias("response"), part(F.col("type") == "request").alias("request"),
                    part(F.col("type") == "metadata").alias("metadata")))
    return grouped.select("record_id", F.explode(F.arrays_zip("response", "request", "metadata")).alias("c")).select(
        "record_id", "c.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and tell how each page is stored.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type
    (response or revisit) and refers_to, the page_id of the response that a
    revisit stands for. A null html is an empty payload; repeated rows each
    make a capture; an empty table gives no rows.
    """
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(mark_revisits(read_table(spark, data_dir, "pages")), path)
    captures = assemble_transactions(read_archives(spark, path, with_content=False))
    page = F.regexp_extract(F.col("metadata.content").cast("string"), r"page: (-?\d+)", 1)
    first = F.regexp_extract("response.refers_to", r"urn:capture:(-?\d+):", 1)
    return captures.select(F.nullif(page, F.lit("")).cast("long").alias("page_id"), "response.payload_bytes",
                           "response.payload_digest", F.col("response.type").alias("record_type"),
                           F.nullif(first, F.lit("")).cast("long").alias("refers_to"))
