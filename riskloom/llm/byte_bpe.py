"""Byte-level BPE encoding and decoding of texts of any length.

A text is first split into pre-tokens by a pattern, then each pre-token is
encoded. Long texts are cut into overlapping chunks that are split in parallel.
Where two neighbouring chunks agree on the start of a pre-token inside their
overlap, both splits are the same from there on, so the text is cut at that
point and the pieces are encoded in parallel too. Decoding concatenates the
bytes of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import tokens
from riskloom.llm.common import text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10

#: Texts whose ids leave a task together.
SLICE_ROWS = 256

#: A split can depend on this many characters after a pre-token's start, apart from runs that reach the chunk's end.
LOOKAHEAD_CHARS = 4


def _encode(rows: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """Replace the last column, a text, by ``ids``."""
    kept = rows.columns[:-1]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept) + ", ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.byte_encoding(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                # Python integers take many times the memory of an array, so no more than one text has them.
                ids = [np.array(encoding.encode_ordinary(t.as_py()), np.int32) for t in part.columns[-1]]
                columns = [*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "ids"])

    return rows.mapInArrow(encode, schema)


def _chunks(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of each text, by ``row`` and ``chunk``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*batch.columns):
                text = text.as_py()
                parts = [text[at : at + chunk + overlap] for at in range(0, len(text), chunk)]
                n = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * n), pa.array([doc_id.as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(parts)],
                    ["row", "doc_id", "chunk", "text"],
                )

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        cut, "row bigint, doc_id bigint, chunk int, text string"
    )


def _with_starts(chunks: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Add where pre-tokens start in the overlap with the chunk before (``heads``) and after (``tails``).

    Positions count from the start of the overlap. Starts after white space are
    left out, as a piece that ended in white space would be split differently alone.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        ints = pa.list_(pa.int32())
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                sure = len(text) - LOOKAHEAD_CHARS
                starts = [m.start() for m in split.finditer(text)]
                starts = [s for s in starts if 0 < s <= sure and not text[s - 1].isspace()]
                heads.append([s for s in starts if s < overlap])
                tails.append([s - chunk for s in starts if s >= chunk])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, ints), pa.array(tails, ints)], [*batch.schema.names, "heads", "tails"]
            )

    return chunks.mapInArrow(
        find, "row bigint, doc_id bigint, chunk int, text string, heads array<int>, tails array<int>"
    )


def stitched_pieces(docs: DataFrame, pattern: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Cut long texts at pre-token starts on which neighbouring chunks agree.

    Returns ``row``, ``doc_id``, ``piece`` (ascending in the text) and ``text``.
    Chunks that agree nowhere, as inside one very long word, stay together in one
    piece, so every cut is exact.
    """
    chunks = _chunks(docs, chunk, overlap).repartition("row", "chunk")
    order = Window.partitionBy("row").orderBy("chunk")
    cut = F.array_min(F.array_intersect("tails", F.lead("heads").over(order)))
    found = _with_starts(chunks, pattern, chunk, overlap).withColumn("cut", cut)
    begin = F.lag("cut").over(order)
    last = F.lead("chunk").over(order).isNull()
    found = found.withColumn("begin", begin).withColumn("last", last)
    piece = F.count("begin").over(order)
    start = F.coalesce("begin", F.lit(0))
    end = F.when(F.col("last"), F.char_length("text")).otherwise(chunk + F.coalesce("cut", F.lit(0)))
    parts = found.select("row", "doc_id", "chunk", piece.alias("piece"), F.substring("text", start + 1, end - start).alias("text"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "text"))), lambda x: x["text"]), "")
    return parts.groupBy("row", "doc_id", "piece").agg(joined.alias("text"))


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    pattern: str = tokens.SPLIT_PATTERN,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of whole texts: ``doc_id`` and ``ids``, one row per input row.

    Reads ``doc_id`` and ``text``; null counts as empty and gives no ids. Texts of up
    to ``chunk`` characters are encoded where they are read; only longer ones are
    cut, spread over the cluster and put together again.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), text_of("text").alias("text"))
    short = _encode(docs.where(F.char_length("text") <= chunk), ranks, pattern)
    pieces = stitched_pieces(docs.where(F.char_length("text") > chunk), pattern, chunk, overlap)
    parts = F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"])
    long = _encode(pieces, ranks, pattern).groupBy("row", "doc_id").agg(F.flatten(parts).alias("ids"))
    return short.union(long.select("doc_id", "ids"))


def decode_ids(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens in ``ids``; null stays null."""
    ship_package(rows.sparkSession)

    @F.pandas_udf("binary")
    def decode(column):
        encoding = tokens.byte_encoding(ranks)
        return column.map(lambda ids: None if ids is None else encoding.decode_bytes(ids.tolist()))

    return rows.withColumn("decoded", decode("ids"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' ids and of the bytes decoded from them."""
    ranks = tokens.vocabulary(tokens.BYTE_VOCABULARY)
    ids = encode_texts(read_table(spark, root, "documents"), ranks)
    return decode_ids(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
