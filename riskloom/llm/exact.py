"""Exact duplicates by distributed radix partitioning of the texts themselves.

Texts are split by successive digits, most significant first, until a group
has one member or its texts have ended. The first digit is the byte length with
the first 64 bytes, so the end of a text is part of its key and most texts are
alone after one round. Later digits are 64 KiB wide and double each round, so the
number of rounds grows with the logarithm of the longest repeated text. Equality is
decided by the bytes alone; no digest takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import only_kept, stored, text_of
from riskloom.sources.tables import read_table

HEAD_BYTES = 64
DIGIT_BYTES = 1 << 16

#: Characters that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """``text`` without the characters of ``IGNORED``."""
    for c in IGNORED:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _with_digit(rows: DataFrame, start: int, width: int) -> DataFrame:
    return rows.withColumn("digit", F.substring("rest", start - HEAD_BYTES + 1, width))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when identical without white space (``IGNORED``); null counts as empty, and
    empty texts equal each other. The row with the most characters in its
    original text stays, then the one with the smallest ``doc_id`` (null first).
    Returns for every row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the compared text). Rows repeated under one ``doc_id``
    count and are returned one by one.

    Whole texts are shuffled once, by their first digit. A group of copies of any size is only ever counted by partial aggregation;
    its rows are joined with stored keys, so adaptive execution can split them.
    """
    text = text_of("text")
    plain = docs.select("doc_id", F.char_length(text).alias("n_points"), without_spaces(text).alias("plain"))
    keyed = plain.select(
        "doc_id",
        "n_points",
        F.octet_length("plain").alias("n_bytes"),
        F.sha2("plain", 256).alias("text_sha256"),
        F.substring(F.col("plain").cast("binary"), 1, HEAD_BYTES).alias("head"),
        F.col("plain").cast("binary").alias("plain"),
    )
    heads = stored(keyed.drop("plain"), "exact-heads")
    key = ["n_bytes", "head"]
    shared = heads.groupBy(*key).count().where("count > 1")
    shared = stored(shared.select(*key, F.monotonically_increasing_id().alias("group")), "exact-groups")
    alone = heads.join(shared, key, "left_anti")

    # Rows whose head is shared, with the text after the head; ended ones are groups already.
    # The list of heads grows with the corpus, so it is not broadcast even where it is small.
    long = shared.where(F.col("n_bytes") > HEAD_BYTES)
    open_rows = stored(
        keyed.join(long.hint("merge"), key).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id", "n_points", "text_sha256", "n_bytes", "group",
            F.substring("plain", HEAD_BYTES + 1, 2**31 - 1).alias("rest"),
        ),
        "exact-texts",
    )
    columns = ["doc_id", "n_points", "text_sha256", "group"]
    ended = [heads.join(shared.where(F.col("n_bytes") <= HEAD_BYTES), key).select(*columns, F.lit(0).alias("round"))]
    single = [alone.select("doc_id", "text_sha256")]

    members = open_rows.drop("rest")
    current = _with_digit(open_rows, HEAD_BYTES, DIGIT_BYTES).drop("rest")
    start, width, rounds = HEAD_BYTES, DIGIT_BYTES, 1
    while not members.isEmpty():
        split = current.groupBy("group", "digit").count()
        split = stored(
            split.select("group", "digit", "count", F.monotonically_increasing_id().alias("next")), "exact-groups"
        )
        members = stored(
            current.join(split, ["group", "digit"]).drop("group", "digit").withColumnRenamed("next", "group"),
            "exact-rows",
        )
        single.append(members.where("count = 1").select("doc_id", "text_sha256"))
        members = members.where("count > 1").drop("count")
        start += width
        ended.append(members.where(F.col("n_bytes") <= start).select(*columns, F.lit(rounds).alias("round")))
        members = members.where(F.col("n_bytes") > start)
        width *= 2
        rounds += 1
        rest = open_rows.where(F.col("n_bytes") > start).select("row", "rest")
        current = _with_digit(members.join(rest, "row"), start, width).drop("rest")

    copies = ended[0]
    for part in ended[1:]:
        copies = copies.union(part)
    singles = single[0]
    for part in single[1:]:
        singles = singles.union(part)
    best = stored(
        copies.groupBy("round", "group").agg(
            F.min(F.struct((-F.col("n_points")).alias("shorter"), "doc_id")).alias("best"),
            F.count("*").alias("group_size"),
        ),
        "exact-best",
    )
    found = copies.join(best, ["round", "group"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "text_sha256"
    )
    lone = singles.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return found.union(lone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts, whatever their ids; the stage of the corpus pipeline.

    The row with the most characters stays, then the first stored one.
    """
    return only_kept(docs, exact_duplicates)


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
