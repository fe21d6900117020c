"""Passages that repeat across documents, found by runs of consecutive sentences and words.

Every run of a few consecutive sentences is hashed, and the hashes of all
documents are joined. The first document keeps a repeated run; in the others
its sentences are removed.

A passage can also start or end inside a sentence, or have few but long ones. What
the sentences leave is therefore compared by runs of words, joined the same way. To
hash only runs that can repeat, each text is first reduced to anchors: short word
n-grams picked by their hash alone, at least one in every run of words. Only
the runs around anchors that occur twice are hashed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import numbered, stored, text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: Consecutive sentences in a run.
RUN_SENTENCES = 3

#: Repeated stretches with fewer words, such as headers and slogans, stay.
LEAST_WORDS = 30

#: Words of an anchor. Longer ones repeat less by chance, but more of them are needed.
ANCHOR_WORDS = 10

#: White space after the end of a sentence, which full-width marks don't need, or line breaks.
_BREAK = re.compile(r"((?<=[.!?…。！？])\s+|(?<=[。！？])(?![。！？\s])|\n+)")

#: Kana and Chinese characters; written without spaces, each counts as a word, with the marks after it.
_WIDE = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_WIDE = re.compile(f"[{_WIDE}]")
_WORD = re.compile(rf"[{_WIDE}][。！？、，：；…」』）”’]*|[^\s{_WIDE}]+")


def sentences(text: str) -> list[str]:
    """Split ``text`` into sentences with the white space after them; joined, they give ``text``."""
    parts = _BREAK.split(text)
    parts.append("")
    whole = [a + b for a, b in zip(parts[::2], parts[1::2])]
    return [s for s in whole if s]


def words_of(text: str) -> list[str]:
    """Words of ``text``: its parts between white space, and single characters of scripts without spaces."""
    return text.split() if text.isascii() or not _HAS_WIDE.search(text) else _WORD.findall(text)


def run_hashes(text: str, run: int = RUN_SENTENCES) -> list[int | None]:
    """Hash of the run starting at each sentence, null where the text had the same run before.

    Letter case and the white space around sentences don't count.
    """
    parts = [s.strip() for s in sentences(text.lower())]
    seen: set[int] = set()
    found: list[int | None] = []
    for i in range(len(parts) - run + 1):
        value = xxhash.xxh3_64_intdigest("\n".join(parts[i : i + run])) - (1 << 63)
        found.append(None if value in seen else value)
        seen.add(value)
    return found


def word_hashes(words: list[str], size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; empty for fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    factors = np.random.default_rng(20240607).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        total += hashes[i : i + n] * factor
    return (total ^ (total >> np.uint64(31))).view(np.int64)


def anchors(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of n-grams such that equal runs of ``size`` words share one."""
    grams = word_hashes(words, min(ANCHOR_WORDS, size))
    if len(words) < size:
        return np.zeros(0, np.int64), grams[:0]
    around = np.lib.stride_tricks.sliding_window_view(grams, size - min(ANCHOR_WORDS, size) + 1)
    at = np.unique(around.argmin(axis=1) + np.arange(len(around)))
    return at, grams[at]


def word_runs(words: list[str], near: list[int], size: int) -> tuple[list[int], list[int | None]]:
    """Starts and hashes of the runs of ``size`` words that hold an anchor at one of ``near``.

    The hash is null where the text had the same run before, unless the two overlap.
    """
    hashes = word_hashes(words, size)
    wanted = np.zeros(len(hashes) + 1, np.int64)
    at = np.array([a for a in near if a + min(ANCHOR_WORDS, size) <= len(words) and len(hashes)], dtype=np.int64)
    np.add.at(wanted, np.maximum(at + min(ANCHOR_WORDS, size) - size, 0), 1)
    np.add.at(wanted, np.minimum(at + 1, len(hashes)), -1)
    starts = np.flatnonzero(np.cumsum(wanted[:-1])).tolist()
    first: dict[int, int] = {}
    found = [None if first.setdefault(h, i) + size <= i else h for i, h in zip(starts, hashes[starts].tolist())]
    return starts, found


def covered_sentences(n: int, starts: list[int], run: int) -> np.ndarray:
    """Which of ``n`` sentences belong to the runs at ``starts``."""
    covered = np.zeros(n, dtype=bool)
    for s in starts:
        covered[s : s + run] = True
    return covered


def without_runs(
    text: str, starts: list[int], word_starts: list[int], run: int, least_words: int
) -> tuple[str, int]:
    """``text`` without the runs of sentences and of words at the given starts, and how many sentences lost words.

    ``starts`` counts sentences, ``word_starts`` words. Stretches of adjoining sentences with
    fewer than ``least_words`` words stay. White space after removed words goes with them.
    """
    parts = sentences(text)
    covered = np.append(covered_sentences(len(parts), starts, run), False)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered])))
    for begin, end in zip(edges[::2], edges[1::2]):
        if sum(len(words_of(s)) for s in parts[begin:end]) < least_words:
            covered[begin:end] = False
    lengths = [len(s) for s in parts]
    gone = np.repeat(covered[:-1], lengths)
    if word_starts:
        places = [m.start() for m in _WORD.finditer(text)] + [len(text)]
        for s in word_starts:
            if s + least_words < len(places):
                gone[places[s] : places[s + least_words]] = True
    if not gone.any():
        return text, 0
    touched = np.logical_or.reduceat(gone, np.cumsum([0, *lengths[:-1]]))
    edges = [0, *(np.flatnonzero(np.diff(gone)) + 1).tolist(), len(text)]
    return "".join(text[a:b] for a, b in zip(edges, edges[1:]) if not gone[a]), int(touched.sum())


def _measured(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """Per document the hashes of its sentence runs and its anchors.

    ``low`` and ``high`` are the first and last sentence that runs of words around an anchor reach.
    """
    width = min(ANCHOR_WORDS, least_words)
    names = ["key", "runs", "at", "grams", "low", "high"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(1):
                text = t.as_py()
                parts = [words_of(s) for s in sentences(text.lower())]
                words = [w for part in parts for w in part]
                at, grams = anchors(words, least_words)
                ends = np.cumsum([len(part) for part in parts])
                low = np.searchsorted(ends, np.maximum(at + width - least_words, 0), "right")
                high = np.searchsorted(ends, np.minimum(at + least_words, len(words)) - 1, "right")
                rows.append((run_hashes(text, run), at, grams, low, high))
            columns = [pa.array([r[i] for r in rows], pa.list_(t)) for i, t in enumerate(
                [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
            )]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    schema = "key bigint, runs array<bigint>, at array<int>, grams array<bigint>, low array<int>, high array<int>"
    return docs.select("key", "text").mapInArrow(measure, schema)


def _repeats(runs: DataFrame) -> DataFrame:
    """Per document the starts of the runs that an earlier document has, or the same one before.

    ``runs`` has ``key``, ``start`` and ``run``, the hash.
    """
    shared = runs.where("run is not null").groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    shared = stored(shared.where(F.col("first") != F.col("last")).drop("last"), "shared-runs")
    later = runs.join(shared.hint("merge"), "run").where(F.col("key") != F.col("first")).select("key", "start")
    later = later.union(runs.where("run is null").select("key", "start"))
    return stored(later.groupBy("key").agg(F.collect_set("start").alias("starts")), "repeated-runs")


def _open_anchors(measured: DataFrame, starts: DataFrame, run: int) -> DataFrame:
    """``key``, ``at`` and ``gram`` of the anchors near words that the sentence runs at ``starts`` leave."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, grams = [], [], []
            for key, at, gram, low, high, gone in zip(*(c.to_pylist() for c in batch.columns)):
                if gone and at:
                    left = np.cumsum(np.append(0, ~covered_sentences(max(high[-1] + 1, 0), gone, run)))
                    stay = np.flatnonzero(left[np.array(high) + 1] > left[low])
                    at, gram = [at[i] for i in stay], [gram[i] for i in stay]
                keys += [key] * len(at)
                places += at
                grams += gram
            columns = [pa.array(keys, pa.int64()), pa.array(places, pa.int32()), pa.array(grams, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "at", "gram"])

    rows = measured.drop("runs").join(starts.hint("merge"), "key", "left")
    return rows.select("key", "at", "grams", "low", "high", "starts").mapInArrow(select, "key bigint, at int, gram bigint")


def _word_runs(texts: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """``key``, ``start`` and ``run`` of the runs of words around anchors that occur more than once."""
    shared = stored(found.groupBy("gram").count().where("count > 1").select("gram"), "shared-anchors")
    near = found.join(shared.hint("merge"), "gram").groupBy("key").agg(F.collect_set("at").alias("near"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, at in zip(*batch.columns):
                starts, runs = word_runs(words_of(text.as_py().lower()), at.as_py(), size)
                columns = [pa.array([key.as_py()] * len(starts), pa.int64()), pa.array(starts, pa.int32()), pa.array(runs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "run"])

    rows = texts.join(near.hint("merge"), "key").select("key", "text", "near")
    return rows.mapInArrow(measure, "key bigint, start int, run bigint")


def remove_repeated_spans(docs: DataFrame, run: int = RUN_SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove from every document the passages that an earlier one already has.

    Reads ``doc_id`` and ``text``. A run of ``run`` sentences that several documents
    share stays in the first of them, in stored order, and there at its
    first place; elsewhere its sentences go, if the stretch they form has at least
    ``least_words`` words. So does any run of ``least_words`` words or more, wherever in a
    sentence it starts or ends. Letter case and white space between words don't count.
    Chinese characters and kana count as words. Null texts stay as they are. Every row is a document, whatever its ``doc_id``.
    Returns the input columns with the new ``text``, and ``removed_sentences``, the number
    of sentences that went or lost words.

    Runs are compared by 64-bit hashes. A run that very many documents share is reduced
    to one row per task before the shuffle.
    """
    ship_package(docs.sparkSession)
    rows, row = numbered(docs)
    key = F.col(row)
    texts = rows.select(key.alias("key"), text_of("text").alias("text"))
    measured = stored(_measured(texts, run, least_words), "sentence-runs")
    starts = _repeats(measured.select("key", F.posexplode("runs").alias("start", "run")))
    found = stored(_open_anchors(measured, starts, run), "anchors")
    words = _repeats(stored(_word_runs(texts, found, least_words), "word-runs"))
    starts = starts.join(words.withColumnRenamed("starts", "word_starts"), "key", "full")

    @F.pandas_udf("text string, n int")
    def clean(text: pd.Series, at: pd.Series, words: pd.Series) -> pd.DataFrame:
        listed = lambda x: [] if x is None else list(x)
        done = [
            (None, 0) if t is None else without_runs(t, listed(s), listed(w), run, least_words)
            for t, s, w in zip(text, at, words)
        ]
        return pd.DataFrame(done, columns=["text", "n"])

    kept = [c for c in docs.columns if c not in ("text", "removed_sentences")]
    rows = rows.select(F.struct(*kept).alias("doc"), "text", key.alias("key")).join(starts.hint("merge"), "key", "left")
    touched = F.when(F.col("starts").isNotNull() | F.col("word_starts").isNotNull(), text_of("text"))
    rows = rows.withColumn("clean", clean(touched, "starts", "word_starts"))
    text = F.when(F.col("clean.n") > 0, F.col("clean.text")).otherwise(F.col("text")).alias("text")
    columns = [text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_sentences"]
    return rows.select(*columns, F.col("clean.n").alias("removed_sentences"))


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with repeated passages removed; a stage of the corpus pipeline.

    Documents of which nothing is left go. ``n_chars`` follows the text where it changed.
    """
    cleaned = remove_repeated_spans(docs)
    changed = F.col("removed_sentences") > 0
    rows = cleaned.where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return rows.select(docs.columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents' texts without the passages that earlier documents have."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).withColumn("changed", F.col("removed_sentences") > 0)
