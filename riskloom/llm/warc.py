"""Web archives (WARC 1.1): writing captures, reading records, assembling transactions.

A capture is three records: the request, the response (or a revisit of an
equal payload) and metadata; request and metadata name the response in
``WARC-Concurrent-To``. Archives are written and read by Spark's text source:
every record starts with its version line and the id of the writing run, and
that id, drawn at random for each run, cannot occur in a payload, so records
split cleanly however large the archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table

CRLF = "\r\n"
VERSION = "WARC/1.1"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of ``data`` in upper-case base32, as archives write payload digests."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS32, BASE32)


def _record(run: str, kind: Column | str, record_id: Column, fields: list[Column], content: str, block: Column) -> Column:
    """One record without the blank lines that end it; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = [
        F.lit(VERSION),
        F.lit(f"WARC-Warcinfo-ID: <urn:uuid:{run}>"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        *fields,
        F.lit(f"Content-Type: {content}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *head), F.lit(CRLF * 2), block)


def mark_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``revisits``, the id of the capture that holds an equal payload.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest ``id`` keeps the payload; ``revisits`` is null for it and for smaller
    payloads. The narrow digests are stored first, so a payload that fills a large
    part of the table is counted by partial aggregation and joined in split partitions.
    """
    captures = captures.withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
    last = captures.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("last"), F.count("*").alias("n")
    )
    last = stored(last.where("n > 1").drop("n"), "warc-payloads")
    joined = captures.join(last, "digest", "left")
    return joined.withColumn("revisits", F.when(F.col("last") != F.col("id"), F.col("last"))).drop("last")


def write_archives(captures: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write captures as gzipped WARC files under ``path``; returns the id of the run.

    ``captures`` has ``id`` (bigint), ``url``, ``payload`` (string), ``digest`` and
    ``revisits``. Null URLs leave out the target; line breaks in a URL are written
    as spaces. A revisit keeps its HTTP header, with the payload's length, but no payload.
    """
    run = str(uuid.uuid4())
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    record = lambda kind, of=name: F.concat(F.lit(f"urn:capture:{run}:{kind}:"), of)
    url = F.translate("url", CRLF, "  ")
    common = [F.concat(F.lit("WARC-Target-URI: "), url), F.lit(f"WARC-Date: {date}")]
    twin = F.concat(F.lit("WARC-Concurrent-To: <"), record("response"), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(CRLF * 2),
    )
    revisit = F.col("revisits").isNotNull()
    response = _record(
        run,
        F.when(revisit, "revisit").otherwise("response"),
        record("response"),
        [
            *common,
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
            F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            F.when(
                revisit,
                F.concat(F.lit("WARC-Refers-To: <"), record("response", F.col("revisits").cast("string")), F.lit(">")),
            ),
        ],
        "application/http;msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))),
    )
    get = F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}"))
    request = _record(run, "request", record("request"), [*common, twin], "application/http;msgtype=request", get)
    about = F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string"), F.lit(CRLF))
    metadata = _record(run, "metadata", record("metadata"), [*common, twin], "application/warc-fields", about)
    records = captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
    return run


def read_records(spark: SparkSession, path: str, run: str | None = None) -> DataFrame:
    """Records of the archives under ``path``, one row each.

    With the ``run`` that :func:`write_archives` returned, records split exactly.
    Without it any version line starts a record, so a payload that quotes one is cut; ``complete`` is false where a block is shorter than its
    ``Content-Length``. Returns ``type``, ``record_id``, ``concurrent_to``, ``refers_to``,
    ``url``, ``digest``, ``block`` (binary) and ``complete``.
    """
    # The separator starts with the version line, not with the line breaks before it: a block may
    # end in line breaks too, and the text source can miss a separator that overlaps with them.
    start = f"{VERSION}{CRLF}" + (f"WARC-Warcinfo-ID: <urn:uuid:{run}>{CRLF}" if run else "")
    raw = spark.read.option("lineSep", start).text(path).where("value != ''")
    head = F.substring_index("value", CRLF * 2, 1)
    field = lambda name: F.nullif(
        F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )
    plain = lambda name: F.regexp_replace(field(name), "^<|>$", "")
    length = F.coalesce(field("Content-Length").try_cast("int"), F.lit(0))
    return (
        raw.select("value", head.alias("head"))
        .select(
            field("WARC-Type").alias("type"),
            plain("WARC-Record-ID").alias("record_id"),
            plain("WARC-Concurrent-To").alias("concurrent_to"),
            plain("WARC-Refers-To").alias("refers_to"),
            field("WARC-Target-URI").alias("url"),
            F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
            length.alias("length"),
            F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, length).alias("block"),
        )
        .withColumn("complete", F.octet_length("block") == F.col("length"))
        .drop("length")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the records concurrent to it.

    Requests and metadata are merged by the record they are concurrent to, then joined
    once with the responses, whose payloads move only in that join. Captures without a
    request or metadata get nulls there; records concurrent to no response are left out.
    Returns ``record_id``, ``url``, ``response`` (``type``, ``refers_to``, ``digest``,
    ``http_header``, ``payload``), ``request`` and ``metadata`` (texts).
    """
    main = records.where(F.col("type").isin("response", "revisit"))
    parts = records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
    text = F.col("block").cast("string")
    parts = parts.groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.min(F.when(F.col("type") == "request", text)).alias("request"),
        F.min(F.when(F.col("type") == "metadata", text)).alias("metadata"),
    )
    header = F.substring_index(text, CRLF * 2, 1)
    response = F.struct(
        "type",
        "refers_to",
        "digest",
        header.alias("http_header"),
        F.substring("block", F.octet_length(header) + 5, 2**31 - 1).alias("payload"),
    )
    return main.join(parts, "record_id", "left").select(
        "record_id", "url", response.alias("response"), "request", "metadata"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and list what each capture holds.

    ``request_line`` comes from the capture's request. The size of a revisited payload, which the
    capture itself lacks, comes from its metadata.
    """
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    path = scratch_path(spark, "warc")
    run = write_archives(mark_revisits(pages), path)
    captures = assemble_captures(read_records(spark, path, run))
    number = lambda c: F.regexp_extract(c, r"(\d*)$", 1).try_cast("long")
    revisit = F.col("response.type") == "revisit"
    return captures.select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.regexp_extract("metadata", r"payload-bytes: (\d+)", 1).try_cast("long"))
        .otherwise(F.octet_length("response.payload").cast("long"))
        .alias("payload_bytes"),
        F.when(revisit, F.col("response.digest")).otherwise(sha1_base32(F.col("response.payload"))).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number("response.refers_to").alias("refers_to"),
        F.substring_index("request", CRLF, 1).alias("request_line"),
    )
