"""Near-duplicate documents: a similarity join on word n-grams.

Documents are sets of word n-grams, compared by the Jaccard index. MinHash
values that agree in a whole band make two documents candidates. Candidates
are compared a few values at a time, and dropped as soon as the posterior
probability that they reach the threshold falls below a tolerance. What is left
is verified exactly on the n-grams themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import (
    block_pairs,
    connected_components,
    local_roots,
    only_kept,
    sorted_groups,
    stored,
    text_of,
)
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8

#: Two documents at the threshold share no band with a probability of 5e-5.
BANDS, BAND_VALUES = 25, 5

#: Values compared between two looks at the posterior.
STEP = 25

#: Pairs less likely than this to reach the threshold are dropped.
TOLERANCE = 1e-4

#: Rows of a group that one side of a comparison holds at most, roughly.
BLOCK = 1024

_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64)
_POSITIONS = _RANDOM.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of ``WORDS`` words, in lower case.

    A text with fewer words is one n-gram of all of them; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(hashes) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(hashes))):
        total += hashes[i : i + n] * _POSITIONS[i]
    return np.unique(total ^ (total >> np.uint64(31)))


def minhash(grams: np.ndarray) -> np.ndarray:
    """The smallest of the n-grams' hashes under each of ``BANDS * BAND_VALUES`` functions."""
    low = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(grams), 2048):
        part = grams[at : at + 2048]
        low = np.minimum(low, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1))
    return low >> np.uint64(32)


def least_matches(threshold: float, tolerance: float = TOLERANCE, total: int = BANDS * BAND_VALUES) -> dict[int, int]:
    """Per number of compared values, the fewest matches with which a pair stays a candidate.

    With a uniform prior, the posterior probability that the index is at least
    ``threshold`` after ``m`` matches of ``n`` is that of at most ``m`` successes in
    ``n + 1`` draws at the threshold.
    """
    found = {}
    for n in range(STEP, total + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found[n] = m
    return found


def candidate_roots(signatures: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Root of each row under the pairs that survive pruning, found without listing all pairs.

    Rows are reached from one another; each is compared with those not reached yet.
    """
    root = np.full(len(signatures), -1)
    for start in range(len(signatures)):
        if root[start] >= 0:
            continue
        root[start] = start
        queue = [start]
        while queue:
            open_rows = np.flatnonzero(root < 0)
            if not len(open_rows):
                break
            one = signatures[queue.pop()]
            same = np.zeros(len(open_rows), np.int64)
            for n, m in least.items():
                same += (signatures[open_rows, n - STEP : n] == one[n - STEP : n]).sum(axis=1)
                stay = same >= m
                open_rows, same = open_rows[stay], same[stay]
            root[open_rows] = start
            queue.extend(open_rows.tolist())
    return root


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each document of ``left`` shares with each of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[place] > 1
    owner, place = owner[shared], (np.cumsum(n > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        begin, end = np.searchsorted(place, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[begin:end], place[begin:end] - at] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def _signatures(docs: DataFrame) -> DataFrame:
    """``key``, ``grams`` (digest of the n-gram set, null if empty), ``bands`` and ``signature`` per document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bands, signatures = [], [], []
            for text in batch.column(1):
                grams = shingles(text.as_py())
                if not len(grams):
                    sets.append(None), bands.append(None), signatures.append(None)
                    continue
                values = minhash(grams)
                sets.append(xxhash.xxh3_128_digest(grams.tobytes()))
                mixed = (values.reshape(BANDS, BAND_VALUES) * _BAND_FACTORS).sum(axis=1)
                bands.append((mixed ^ (mixed >> np.uint64(29))).view(np.int64))
                signatures.append(values.astype(np.uint16).tobytes())
            columns = [batch.column(0), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "grams", "bands", "signature"])

    return docs.select("key", "text").mapInArrow(measure, "key bigint, grams binary, bands array<bigint>, signature binary")


def _candidate_edges(reps: DataFrame, least: dict[int, int], block: int) -> DataFrame:
    """Edges ``u``, ``v`` that connect all documents joined by surviving candidate pairs."""
    banded = reps.select("key", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "bands")
    rows = banded.join(shared, "band").join(reps.select("key", "signature"), "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["band", "lo", "hi"]):
            keys = group.column("key").to_numpy()
            data = b"".join(group.column("signature").to_pylist())
            root = candidate_roots(np.frombuffer(data, np.uint16).reshape(len(keys), -1), least)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[root[linked]])], ["u", "v"])

    return block_pairs(rows, "band", "size", "key", block).mapInArrow(compare, "u bigint, v bigint")


def _verified_links(rows: DataFrame, threshold: float, block: int) -> DataFrame:
    """Per document and block of its group: ``links`` (copies counted) and a linked ``root``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component", "lo", "hi"]):
            keys, copies = group.column("key").to_numpy(), group.column("copies").to_numpy()
            grams = [shingles(t.as_py()) for t in group.column("text")]
            sizes = np.array([len(g) for g in grams])
            one = group.column("side").to_numpy() == group.column("lo").to_numpy()
            within = bool(one.all()) and group.column("lo")[0] == group.column("hi")[0]
            a = np.flatnonzero(one)
            b = a if within else np.flatnonzero(~one)
            if not len(a) or not len(b):
                continue
            both = common_counts([grams[i] for i in a], [grams[i] for i in b])
            linked = both >= threshold * (sizes[a][:, None] + sizes[b] - both) - 1e-6
            if within:
                np.fill_diagonal(linked, False)
            links = np.zeros(len(keys), np.int64)
            links[a] += linked @ copies[b]
            if not within:
                links[b] += copies[a] @ linked
            i, j = np.nonzero(linked)
            root = local_roots(len(keys), a[i], b[j])
            found = np.flatnonzero(links)
            columns = [pa.array(keys[found]), pa.array(links[found]), pa.array(keys[root[found]])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "links", "root"])

    return block_pairs(rows, "component", "size", "key", block).mapInArrow(verify, "key bigint, links bigint, root bigint")


def near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, block: int = BLOCK
) -> DataFrame:
    """Group documents whose word n-grams have a Jaccard index of at least ``threshold``.

    Reads ``doc_id`` and ``text``. Returns one row per document: ``doc_id``, ``class_id``
    (the smallest ``doc_id`` that links reach), ``n_links`` (other documents linked directly,
    copies included) and ``kept`` (the document is its class's smallest). Documents
    without words, null texts included, link with nothing. A null ``doc_id`` is the smallest.
    Rows repeated under one ``doc_id`` count as copies of each other; :func:`drop_near_duplicates` tells them apart.

    Texts with equal n-grams are one document with copies throughout, so they never form
    pairs. Larger groups of similar texts are compared in pairs of blocks; only the number of
    links and one link per document leave a task.
    """
    ship_package(docs.sparkSession)
    none = -(2**63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(none)).alias("key"), text_of("text").alias("text"))
    rows = stored(_signatures(texts), "signatures")
    classes = rows.where("grams is not null").groupBy("grams").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    reps = stored(rows.join(classes, ["grams", "key"]).dropDuplicates(["key"]).drop("grams"), "representatives")
    components = connected_components(_candidate_edges(reps, least_matches(threshold, tolerance), block))
    components = stored(components.select(F.col("node").alias("key"), "component"), "candidates")
    sizes = stored(components.groupBy("component").agg(F.count("*").alias("size")), "candidate-groups")
    members = components.join(sizes, "component").join(reps.select("key", "copies"), "key")
    links = stored(_verified_links(members.join(texts.dropDuplicates(["key"]), "key"), threshold, block), "links")
    found = connected_components(links.select(F.col("key").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    summary = (
        classes.join(counts, "key", "left")
        .join(found.select(F.col("node").alias("key"), "component"), "key", "left")
        .select(
            "grams",
            F.coalesce("component", "key").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    own = rows.select("key", "grams").join(stored(summary, "classes"), "grams", "left")
    first = F.coalesce("class", "key")
    return own.select(
        F.nullif("key", F.lit(none)).alias("doc_id"),
        F.nullif(first, F.lit(none)).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("key") == first).alias("kept"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with the first stored row of each group of near duplicates, whatever their ids; a stage of the corpus pipeline."""
    return only_kept(docs, near_duplicates)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
