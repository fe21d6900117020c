"""Packing tokenized documents into sequences of fixed capacity.

How many pieces have each length is all that a packing plan needs, and there are
no more lengths than the capacity, so the plan is made on the driver from that
histogram at any corpus size. Lengths whose sums fill a sequence exactly are
consumed first; best fit places the rest. Executors then number the pieces of each
length and look up their places in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import tokens
from riskloom.llm.common import freeing, slices, stored, text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 1

#: Texts are tokenized together up to about this size.
SLICE_BYTES = 1 << 22

#: Rows of one length are numbered in this many independent buckets.
BUCKETS = 1024


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    Reads ``doc_id`` and ``text``; null counts as empty. Each document gets the
    id ``end`` after its last token, so an empty one has one token. Returns per piece
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids``, little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    last = int(end).to_bytes(4, "little")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.word_encoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            for some in slices(batch, "text", SLICE_BYTES):
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encode(some.column("text"))):
                    ids += last
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                    if len(rows) >= 1000:
                        yield batch_of(rows)
                        rows = []
            if rows:
                yield batch_of(rows)
        tokens.word_encoder.cache_clear()  # its encoded words would stay in memory

    return docs.select(F.col("doc_id").cast("bigint"), text_of("text").alias("text")).mapInArrow(
        freeing(cut), schema
    )


class _Complements:
    """Which available lengths fill a gap exactly: one, two or three of them.

    ``left`` holds how many pieces of each length are available. Sums of two lengths are
    indexed once; as pieces are only ever consumed, a sum that no pair gives any more
    is taken out when a search meets it.
    """

    def __init__(self, left: np.ndarray) -> None:
        self.left = left
        there = (left > 0).astype(float)
        self.pair_sums = np.convolve(there, there)[: len(left)] > 0.5

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the first as long as possible."""
        left, low = self.left, (total + 1) // 2
        # Lengths of at least half the total whose complement is available too.
        fits = np.flatnonzero((left[low:total] > 0) & (left[total - low : 0 : -1] > 0)) + low
        if len(fits) and 2 * fits[0] == total and left[fits[0]] < 2:
            fits = fits[1:]
        return (int(fits[-1]), total - int(fits[-1])) if len(fits) else None

    def partners(self, length: int, gap: int) -> tuple[int, ...] | None:
        """Lengths that fill ``gap`` beside one piece of ``length``, the longest first."""
        left = self.left
        left[length] -= 1
        try:
            if left[gap] > 0:
                return (gap,)
            if self.pair_sums[gap] and (found := self.pair(gap)):
                return found
            firsts = np.arange(gap - 2, 0, -1)
            for first in firsts[(left[firsts] > 0) & self.pair_sums[gap - firsts]].tolist():
                left[first] -= 1
                rest = self.pair(gap - first)
                left[first] += 1
                if rest:
                    return (first, *rest)
                self.pair_sums[gap - first] = self.pair(gap - first) is not None
            return None
        finally:
            left[length] += 1


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Fill sequences from a histogram of piece lengths: ``(lengths in a sequence, number of such sequences)``.

    Going from the longest length down, single lengths, pairs and triples that fill
    the remaining gap exactly are taken as often as all of them last. Lengths left
    over go, longest first, to the open sequence with the smallest gap that holds them.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] += n
    plan: list[tuple[list[int], int]] = []
    rest: list[int] = []
    complements = _Complements(left)
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            gap = capacity - length
            partners = complements.partners(length, gap) if gap else ()
            if partners is None:
                rest.append(length)
                break
            together = [length, *partners]
            times = min(int(left[x]) // together.count(x) for x in set(together))
            plan.append((together, times))
            for x in together:
                left[x] -= times
    by_gap: dict[int, list[tuple[list[int], int]]] = {}
    for length in rest:
        n = int(left[length])
        while n:
            gap = min((g for g in by_gap if g >= length), default=None)
            if gap is None:
                each = capacity // length
                full, over = divmod(n, each)
                for many, times in ((each, full), (over, 1)):
                    if many and times:
                        by_gap.setdefault(capacity - many * length, []).append(([length] * many, times))
                break
            have, times = by_gap[gap].pop()
            each = min(gap // length, n)
            used = min(times, n // each)
            if times > used:
                by_gap[gap].append((have, times - used))
            if not by_gap[gap]:
                del by_gap[gap]
            by_gap.setdefault(gap - each * length, []).append((have + [length] * each, used))
            n -= each * used
    return plan + [x for group in by_gap.values() for x in group]


def _places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of equal pieces: length, first and last number, pieces in a sequence, first sequence, offset."""
    taken: dict[int, int] = {}
    places, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            first = taken.get(length, 0)
            taken[length] = first + each * times
            places.append((length, first, taken[length] - 1, each, sequence, offset))
            offset += each * length
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place: ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` has ``length`` from 1 to ``capacity``; its other columns are kept, but for
    columns named like the two new ones. The pieces are stored first, so their numbering
    survives lost executors. Pieces of one length, which may be most of the corpus, are
    numbered in buckets. The broadcast plan holds at most a few rows for each length.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*kept, F.monotonically_increasing_id().alias("_row")), "pieces")
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(BUCKETS)))
    sizes = stored(rows.groupBy("length", "_bucket").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    places = spark.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "_length bigint, _first bigint, _last bigint, _each bigint, _sequence bigint, _offset bigint",
    )
    own = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("_row")) - 1
    numbered = rows.withColumn("_own", own).join(bases, ["length", "_bucket"])
    numbered = numbered.withColumn("_number", F.col("_base") + F.col("_own"))
    place = (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    turn = F.col("_number") - F.col("_first")
    return numbered.join(F.broadcast(places), place).select(
        *kept,
        (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed_token_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenized pieces of ``docs`` with their ids and places; the last stage of the corpus pipeline."""
    return pack_pieces(token_pieces(docs, tokens.vocabulary(tokens.WORD_VOCABULARY)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' pieces, with a checksum of each piece's ids instead of the ids."""
    pieces = token_pieces(read_table(spark, root, "documents"), tokens.vocabulary(tokens.WORD_VOCABULARY))
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checked).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
