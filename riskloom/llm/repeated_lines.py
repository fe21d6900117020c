"""Lines that repeat across documents, such as menus, footers and licence notes.

Two Bloom filters over the hashes of all lines tell those seen once from those seen
again. Only lines that the second filter holds are shuffled, counted exactly and, where enough
documents share them, removed from all but one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import stored, text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

LEAST_DOCUMENTS = 3
LEAST_CHARS = 20

#: Bits of each filter, a multiple of ``BLOCK_BYTES * 8``: 16 MB, which tell some 30 million different lines apart.
FILTER_BITS = 1 << 27

#: Bits set for a line.
PROBES = 3

#: Filters of all tasks are merged in blocks of this size.
BLOCK_BYTES = 1 << 16

#: White space that doesn't count at the ends of a line.
_MARGIN = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, least_chars: int) -> list[bytes | None]:
    """What each line is compared by: without outer white space, A to Z in lower case; null for shorter ones."""
    keys = [line.strip(_MARGIN).lower() for line in text.split(b"\n")]
    return [
        k if len(k) >= least_chars and (k.isascii() or len(k.decode("utf-8", "replace")) >= least_chars) else None
        for k in keys
    ]


def _digests(text: bytes, least_chars: int) -> list[bytes]:
    """128-bit hashes of the different lines of ``text``."""
    return [xxhash.xxh3_128_digest(k) for k in set(line_keys(text, least_chars)) if k is not None]


class SeenTwice:
    """Two Bloom filters: lines seen once and lines seen again."""

    def __init__(self, bits: int = FILTER_BITS, again: np.ndarray | None = None) -> None:
        self.bits = bits
        self.once = np.zeros(0 if again is not None else bits // 8, np.uint8)
        self.again = np.zeros(bits // 8, np.uint8) if again is None else again

    def _places(self, digests: list[bytes]) -> np.ndarray:
        halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        steps = np.arange(PROBES, dtype=np.uint64)[:, None]
        return ((halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) % np.uint64(self.bits)).astype(np.int64)

    @staticmethod
    def _holds(filter_bits: np.ndarray, places: np.ndarray) -> np.ndarray:
        return ((filter_bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)

    @staticmethod
    def _set(filter_bits: np.ndarray, places: np.ndarray) -> None:
        np.bitwise_or.at(filter_bits, places.ravel() >> 3, np.uint8(1) << (places.ravel() & 7).astype(np.uint8))

    def add(self, digests: list[bytes]) -> None:
        """Note the lines of some documents; a digest given twice was seen in two of them."""
        counts: dict[bytes, int] = {}
        for d in digests:
            counts[d] = counts.get(d, 0) + 1
        if counts:
            places = self._places(list(counts))
            repeated = np.fromiter(counts.values(), np.int64, len(counts)) > 1
            self._set(self.again, places[:, repeated | self._holds(self.once, places)])
            self._set(self.once, places)

    def suspects(self, digests: list[bytes]) -> np.ndarray:
        """Which of the lines were seen in more than one document, and a few others."""
        return self._holds(self.again, self._places(digests)) if digests else np.zeros(0, bool)


def merged(once: np.ndarray, again: np.ndarray, more_once: np.ndarray, more_again: np.ndarray) -> None:
    """Take another task's filters into ``once`` and ``again``; lines that both saw have been seen again."""
    again |= more_again | (once & more_once)
    once |= more_once


def _filter_blocks(texts: DataFrame, least_chars: int, bits: int) -> DataFrame:
    """The filter of repeated lines over all texts, as rows ``block`` and compressed ``again``."""
    names = ["block", "once", "again"]
    pack = lambda part: pa.compress(part.tobytes(), "zstd", asbytes=True)
    unpack = lambda data: np.frombuffer(pa.decompress(data, BLOCK_BYTES, "zstd"), np.uint8)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            seen.add([d for text in batch.column("text") for d in _digests(text.as_py(), least_chars)])
        once, again = seen.once.reshape(-1, BLOCK_BYTES), seen.again.reshape(-1, BLOCK_BYTES)
        used = np.flatnonzero(once.any(axis=1)).tolist()
        for at in range(0, len(used), 16):
            some = used[at : at + 16]
            yield pa.RecordBatch.from_pydict(
                dict(zip(names, [pa.array(some, pa.int32()), [pack(once[b]) for b in some], [pack(again[b]) for b in some]]))
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filters = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([pack(filters[1])])], ["block", "again"])
        for batch in batches:
            for number, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                if number != block:
                    if filters:
                        yield row()
                    block, filters = number, (np.zeros(BLOCK_BYTES, np.uint8), np.zeros(BLOCK_BYTES, np.uint8))
                merged(*filters, unpack(once), unpack(again))
        if filters:
            yield row()

    found = texts.select("text").mapInArrow(collect, "block int, once binary, again binary")
    return found.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, again binary")


def _repeated_filter(texts: DataFrame, least_chars: int, bits: int) -> Broadcast:
    """The filter of repeated lines, ``bits`` in size whatever the corpus holds, on every executor."""
    again = np.zeros((bits // 8 // BLOCK_BYTES, BLOCK_BYTES), np.uint8)
    for row in _filter_blocks(texts, least_chars, bits).toLocalIterator():
        again[row["block"]] = np.frombuffer(pa.decompress(row["again"], BLOCK_BYTES, "zstd"), np.uint8)
    return texts.sparkSession.sparkContext.broadcast(again.ravel())


def _suspected(texts: DataFrame, repeated: Broadcast, least_chars: int, bits: int) -> DataFrame:
    """``key`` and ``line`` (a digest) of the lines that other documents may have too."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits, repeated.value)
        for batch in batches:
            keys, lines = [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                own = _digests(text.as_py(), least_chars)
                lines += own
                keys += [key] * len(own)
            stay = pa.array(seen.suspects(lines))
            columns = [pa.array(keys, pa.int64()).filter(stay), pa.array(lines, pa.binary()).filter(stay)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "line"])

    return texts.mapInArrow(select, "key bigint, line binary")


def without_lines(text: bytes, gone: set[bytes], least_chars: int) -> tuple[bytes, int]:
    """``text`` without the lines whose digests are in ``gone``, and how many went."""
    lines = text.split(b"\n")
    keys = line_keys(text, least_chars)
    kept = [x for x, k in zip(lines, keys) if k is None or xxhash.xxh3_128_digest(k) not in gone]
    return b"\n".join(kept), len(lines) - len(kept)


def remove_repeated_lines(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    least_chars: int = LEAST_CHARS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Remove lines that several documents share from all but the document with the largest ``doc_id``.

    Reads ``doc_id`` and ``text``. Lines end at a line feed and are compared without outer white space and
    the case of A to Z, by 128-bit hashes. Those of at least ``least_chars`` characters that
    ``least_documents`` documents hold lose all their places elsewhere. Rows with one ``doc_id`` are one
    document, those without an id too, which is the smallest. A null text stays null and has one line.
    Returns the input columns with the new ``text``, ``n_lines`` (before) and ``n_dropped``.

    The filters have the same size for every corpus. If one has more different lines than they can tell
    apart, more lines are suspected and counted exactly, with the same result.
    """
    if filter_bits % (8 * BLOCK_BYTES):
        raise ValueError(f"filter_bits must be a multiple of {8 * BLOCK_BYTES}")
    ship_package(docs.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    texts = docs.select(key.alias("key"), text_of("text").cast("binary").alias("text"))
    repeated = _repeated_filter(texts, least_chars, filter_bits)
    pairs = stored(_suspected(texts, repeated, least_chars, filter_bits).distinct(), "suspected-lines")
    shared = pairs.groupBy("line").agg(F.count("*").alias("holders"), F.max("key").alias("keeper"))
    shared = stored(shared.where(F.col("holders") >= least_documents).drop("holders"), "shared-lines")
    gone = pairs.join(shared.hint("merge"), "line").where(F.col("key") != F.col("keeper"))
    gone = stored(gone.groupBy("key").agg(F.collect_list("line").alias("gone")), "dropped-lines")

    @F.arrow_udf("text binary, n bigint")
    def clean(text: pa.Array, lines: pa.Array) -> pa.Array:
        done = [
            (None, 0) if x is None else without_lines(x, set(y), least_chars)
            for x, y in zip((t.as_py() for t in text), (g.as_py() for g in lines))
        ]
        columns = [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n"])

    added = ("n_lines", "n_dropped")
    kept = [c for c in docs.columns if c not in ("text", *added)]
    rows = docs.select(F.struct(*kept).alias("doc"), "text", key.alias("key")).join(gone.hint("merge"), "key", "left")
    touched = F.when(F.col("gone").isNotNull(), F.col("text").cast("binary"))
    rows = rows.withColumn("clean", clean(touched, "gone"))
    text = F.when(F.col("clean.n") > 0, F.col("clean.text").cast("string")).otherwise(F.col("text")).alias("text")
    whole = text_of("text")
    n_lines = F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    return rows.select(
        *[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in added],
        n_lines.cast("bigint").alias("n_lines"),
        F.col("clean.n").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document others have too, and a digest of the text without them."""
    rows = remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(text_of("text"), 256).alias("kept_sha256"))
