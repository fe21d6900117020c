"""Near-duplicate embeddings, found through binary codes of random rotations.

Vectors are rotated at random and reduced to the signs of their components.
With a stored correction factor, a code gives an unbiased estimate of the inner
product with another vector and a bound on its error. Only pairs whose bound reaches the
threshold are computed exactly. Which vectors meet at all is decided by pieces
of the codes: two vectors at the threshold share none of them with a
probability of about one in a million.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import block_pairs, connected_components, local_roots, sorted_groups, stored
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

THRESHOLD = 0.98

#: Pieces of the codes, and bits in each.
TABLES, TABLE_BITS = 32, 16

#: Standard deviations in the error bound of an estimate.
CONFIDENCE = 6.0

BLOCK = 1024


@functools.lru_cache(maxsize=16)
def rotations(dimension: int) -> np.ndarray:
    """Random rotations side by side, enough of them for all pieces of a code."""
    random = np.random.default_rng(dimension)
    number = -(-TABLES * TABLE_BITS // dimension)
    return np.hstack([np.linalg.qr(random.normal(size=(dimension, dimension)))[0] for _ in range(number)])


def code_pieces(vectors: np.ndarray) -> np.ndarray:
    """The pieces of each unit vector's code, as integers below ``2 ** TABLE_BITS``."""
    signs = vectors @ rotations(vectors.shape[1])[:, : TABLES * TABLE_BITS] > 0
    return signs.reshape(len(vectors), TABLES, TABLE_BITS) @ (1 << np.arange(TABLE_BITS))


def possible_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of unit vectors may have an inner product of ``threshold``, by the codes of ``left``.

    A code's inner product with its own vector, the correction factor, makes the estimate
    unbiased; the error has a spread of ``sqrt((1 - factor**2) / factor**2 / (dimension - 1))``.
    """
    dimension = left.shape[1]
    turn = rotations(dimension)[:, :dimension]
    turned = left @ turn
    code = np.where(turned > 0, 1, -1) / np.sqrt(dimension)
    factor = np.einsum("ij,ij->i", code, turned)[:, None]
    estimate = (code.astype(np.float32) @ (right @ turn).T.astype(np.float32)) / factor
    bound = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2) / factor**2 / max(1, dimension - 1))
    return estimate + bound + 1e-5 >= threshold


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = np.array(column.to_pylist(), dtype=np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _keyed(vectors: DataFrame) -> DataFrame:
    """Add ``pieces`` to vectors of any dimensions."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                pieces = pa.array(list(code_pieces(_unit(part.column("vector")))), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, pieces], [*part.schema.names, "pieces"])

    return vectors.mapInArrow(measure, "key bigint, label string, vector array<double>, pieces array<bigint>")


def _links(rows: DataFrame, threshold: float, block: int) -> DataFrame:
    """Per vector and task: ``links`` and a linked ``root``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "lo", "hi"]):
            keys, table = group.column("key").to_numpy(), group.column("table")[0].as_py()
            pieces = np.array(group.column("pieces").to_pylist(), np.uint16)
            vectors = _unit(group.column("vector"))
            one = group.column("side").to_numpy() == group.column("lo").to_numpy()
            within = group.column("lo")[0] == group.column("hi")[0]
            a = np.flatnonzero(one)
            b = a if within else np.flatnonzero(~one)
            open_pairs = possible_pairs(vectors[a], vectors[b], threshold)
            open_pairs &= keys[a][:, None] != keys[b]
            # A pair counts only in the first piece it shares.
            for t in range(table):
                open_pairs &= pieces[a, t][:, None] != pieces[b, t]
            i, j = np.nonzero(np.triu(open_pairs) if within else open_pairs)
            i, j = a[i], b[j]
            near = [
                np.einsum("ij,ij->i", vectors[i[k : k + 50_000]], vectors[j[k : k + 50_000]]) >= threshold
                for k in range(0, len(i), 50_000)
            ]
            if not near:
                continue
            i, j = (x[np.concatenate(near)] for x in (i, j))
            links = np.bincount(i, minlength=len(keys)) + np.bincount(j, minlength=len(keys))
            root = local_roots(len(keys), i, j)
            found = np.flatnonzero(links)
            columns = [pa.array(keys[found]), pa.array(links[found]), pa.array(keys[root[found]])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "links", "root"])

    return block_pairs(rows, "bucket", "size", "key", block).mapInArrow(compare, "key bigint, links bigint, root bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, in double precision.

    Reads ``vec_id``, ``embedding`` and ``label``. Vectors without a label or of another
    dimension, null or zero vectors and those with a null or non-finite component link with
    nothing. Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest
    ``vec_id`` that links reach) and ``kept``. Rows repeated under one ``vec_id`` don't link with
    each other. The codes' pieces are chosen for thresholds near 0.98; a lower one
    needs shorter pieces or more of them.

    Buckets of vectors that share a piece are compared in pairs of blocks, whatever their
    size; only counts and one link per vector leave a task.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))
    )
    rows = usable.select(F.col("vec_id").cast("bigint").alias("key"), F.col("label").cast("string"), vector.alias("vector"))
    rows = stored(_keyed(rows), "codes")
    place = ["label", "dimension", "table", "piece"]
    pieces = rows.select("key", "label", F.size("vector").alias("dimension"), F.posexplode("pieces").alias("table", "piece"))
    shared = pieces.groupBy(*place).agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(shared.withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    met = pieces.join(shared, place).select("key", "bucket", "size", "table")
    links = stored(_links(met.join(rows.drop("label"), "key"), threshold, block), "vector-links")
    found = connected_components(links.select(F.col("key").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy(F.col("key").alias("node")).agg(F.sum("links").alias("links"))
    near = found.join(counts, "node").withColumnRenamed("node", "vec_id")
    first = F.coalesce("component", "vec_id")
    return vectors.select(F.col("vec_id").cast("bigint")).join(near, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        first.alias("component_id"),
        F.col("vec_id").eqNullSafe(first).alias("kept"),
    )


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
