"""Steps that several corpus operators share: stored intermediates, grouped blocks, components."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Cuts the lineage and keeps expensive steps from running twice. The copy
    outlives lost executors. As the result has no partitioning of its own, a
    join with it shuffles both sides and adaptive execution can split hot keys.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def block_pairs(rows: DataFrame, group: str, size: str, key: str, block: int) -> DataFrame:
    """Split groups into blocks and give each pair of blocks of a group its own task rows.

    A group of ``size`` rows falls into ``ceil(size / block)`` blocks by a hash
    of ``key``. Each row is repeated once per block of its group, so that every
    two rows of a group meet in exactly one pair ``(lo, hi)``; ``side`` is the
    row's own block. No task ever holds more than about two blocks.
    """
    blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
    own = rows.withColumn("side", F.pmod(F.xxhash64(key), blocks).cast("int"))
    return (
        own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("lo", F.least("side", "other"))
        .withColumn("hi", F.greatest("side", "other"))
        .drop("other", size)
        .repartition(group, "lo", "hi")
        .sortWithinPartitions(group, "lo", "hi")
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Complete groups of equal ``keys`` from batches sorted by them.

    Only the group at hand is held in memory, and a partition with many small
    groups costs one call instead of one per group.
    """
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        change = np.zeros(table.num_rows - 1, dtype=bool)
        for k in keys:
            values = table.column(k).to_numpy()
            change |= values[1:] != values[:-1]
        start = 0
        for end in np.flatnonzero(change) + 1:
            yield table.slice(start, end - start)
            start = int(end)
        rest = table.slice(start)
    if rest is not None:
        yield rest


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices whose texts in ``column`` have about ``size`` bytes; a longer text is alone or last."""
    if not batch.num_rows:
        return
    before = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(before // size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def freeing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task``, a function for ``mapInArrow``, that gives free memory back to the system when it ends.

    Python workers outlive their tasks; what one kept would add to the memory of later stages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU library
            if trim:
                trim(0)

    return run


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Root of each of ``n`` items under the links ``left[i] - right[i]``; the smallest index of a component."""
    root = np.arange(n)
    if not len(left):
        return root
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _smallest_neighbour(edges: DataFrame, name: str) -> DataFrame:
    return stored(edges.groupBy("u").agg(F.min("v").alias("m")), name)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list reaches.

    ``edges`` has two bigint columns ``u`` and ``v``. Returns ``node`` and
    ``component`` for every node of an edge between different nodes; nulls and
    loops are ignored. Alternates two star steps: each node hands its smallest
    neighbour to the larger ones, then to the smaller ones, until every node
    points at the root of its component. The number of rounds grows with the
    logarithm of the longest chain, and each round is two aggregations and joins.
    """
    down = (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    down = stored(down, "edges")
    mark = None
    while True:
        state = down.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if tuple(state) == mark or not state["n"]:
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                down.select("v", "v").distinct()
            )
        mark = tuple(state)
        both = down.union(down.select("v", "u"))
        smallest = _smallest_neighbour(both, "star")
        large = (
            both.join(smallest, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        large = stored(large, "edges")
        smallest = _smallest_neighbour(large, "star")
        small = large.join(smallest, "u")
        down = stored(
            small.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .distinct(),
            "edges",
        )


def text_of(column: str) -> Column:
    """The text of ``column``, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _reads_files(df: DataFrame) -> bool:
    """Whether ``df`` only selects rows of files, without moving them between tasks."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.children().head()
    return node.nodeName() == "LogicalRelation"


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an own number for every row, and the name of that column.

    Rows that share a ``doc_id``, or have none, can be told apart by it. Rows read from files are split over tasks in
    the same way each time, so their numbers stay the same; others are stored with their numbers first.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    rows = docs.withColumn(name, F.monotonically_increasing_id())
    return rows if _reads_files(docs) else stored(rows, "numbered"), name


def only_kept(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find`` marks as ``kept``, each row being judged as a document of its own.

    ``find`` gets ``doc_id``, the row's number, and ``text``. The dropped numbers grow with the corpus, so both
    sides of the join are shuffled at every size.
    """
    rows, row = numbered(docs)
    dropped = find(rows.select(F.col(row).alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias(row))
    return rows.join(dropped.hint("merge"), row, "left_anti").select(docs.columns)
