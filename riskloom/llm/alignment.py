"""Alignment of two tokenizers' ids over the same texts.

Where both tokenizers end a token at the same byte, the text is cut into groups: the
shortest stretches that both can write. The last tokens of a group end together and are
linked. Linked ids carry what one model knows about its tokens over to another model's
vocabulary, for instance to start embeddings or to compare predictions.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import tokens
from riskloom.llm.common import freeing, slices, stored, text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: Texts, and later their packed tokens, are handled together up to about this size.
SLICE_BYTES = 1 << 18


class Vocabulary:
    """A tokenizer as a function from texts to ids, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], entries: list[bytes]) -> None:
        self.encode = encode
        self.entries = entries
        self.sizes = np.array([len(e) for e in entries], np.int64)

    def covers(self, ids: list[int], text: bytes) -> bool:
        """Whether the tokens' bytes, joined, are ``text``."""
        return b"".join(map(self.entries.__getitem__, ids)) == text


@functools.lru_cache(maxsize=2)
def byte_vocabulary(source: bytes) -> Vocabulary:
    """Byte-level BPE of a ``tokenizers`` file without its special tokens; a space is put before each text."""
    spec = json.loads(source)
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in merges]
    first = len(vocab) - len(merges)
    pre = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or (pre.get("type"), pre.get("add_prefix_space"), pre.get("use_regex", True)) != ("ByteLevel", False, True)
        or any(vocab[x] != first + i for i, x in enumerate(joined))
    ):
        raise ValueError("not a plain byte-level BPE vocabulary with ids in the order of its merges")
    # Ids in the order of the merges are ranks, which the faster library takes.
    byte_of = {letter: b for b, letter in tokens.byte_letters().items()}
    ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in vocab.items()}
    encoding = tiktoken.Encoding("ranks", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(
        lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], sorted(ranks, key=ranks.__getitem__)
    )


@functools.lru_cache(maxsize=2)
def piece_vocabulary(source: bytes) -> Vocabulary:
    """A ``sentencepiece`` model, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    pieces = map(model.id_to_piece, range(model.piece_size()))
    entries = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
    ]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), entries)


def group_sizes(left_ends: list[int], right_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side each group has, from the bytes at which the tokens end."""
    left = dict(zip(left_ends, range(1, len(left_ends) + 1)))
    right = dict(zip(right_ends, range(1, len(right_ends) + 1)))
    common = sorted(left.keys() & right.keys())
    return tuple(
        np.diff(np.fromiter(map(side.__getitem__, common), np.int32, len(common)), prepend=np.int32(0))
        for side in (left, right)
    )


def _packed(arrays: tuple[np.ndarray, ...]) -> bytes:
    return pa.compress(np.concatenate(arrays).astype(np.int32).tobytes(), "zstd", asbytes=True)


def unpacked(row: dict) -> list[np.ndarray]:
    """Ids a, ids b, and how many tokens of a and of b each group has, from a row of ``align_texts``."""
    ends = np.cumsum([row["n_a"], row["n_b"], row["n_groups"], row["n_groups"]])
    return np.split(np.frombuffer(pa.decompress(row["tokens"], int(4 * ends[-1]), "zstd"), np.int32), ends[:-1])


def align_texts(docs: DataFrame, byte_source: bytes, piece_source: bytes) -> DataFrame:
    """Encode whole texts with a byte-level vocabulary (a) and a piece model (b), and group their tokens.

    Reads ``doc_id`` and ``text``. Returns one row per input row, repeated ones too: ``doc_id``, the numbers
    of tokens and groups ``n_a``, ``n_b`` and ``n_groups``, and ``tokens``, compressed 32-bit integers that
    ``unpacked`` and ``token_groups`` read. There are none for null and empty texts, and for texts that the piece
    model changes, since their bytes can't be compared. Nothing is shuffled. Strings of special tokens
    are plain text.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_a", "n_b", "n_groups", "tokens"]
    none = (np.zeros(0, np.int32),) * 4

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_vocabulary(byte_source), piece_vocabulary(piece_source)
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            texts = part.column("text").to_pylist()
            rows = []
            for text, left, right in zip(texts, a.encode(texts), b.encode(texts)):
                found = none
                whole = b" " + text.encode()
                if text and a.covers(left, whole) and b.covers(right, whole):
                    ids = np.array(left, np.int32), np.array(right, np.int32)
                    found = (*ids, *group_sizes(*(np.cumsum(v.sizes[i]).tolist() for v, i in zip((a, b), ids))))
                rows.append((*map(len, found[:3]), _packed(found)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))], names)

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, tokens binary"
    texts = docs.select(F.col("doc_id").cast("bigint"), text_of("text").alias("text"))
    return texts.mapInArrow(freeing(align), schema)


def token_groups(aligned: DataFrame) -> DataFrame:
    """``doc_id``, ``group`` (from 0) and the ids ``a`` and ``b`` of every group in the result of ``align_texts``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for part in slices(batch, "tokens", SLICE_BYTES) for row in part.to_pylist()):
            a, b, *sizes = unpacked(row)
            n = row["n_groups"]
            sides = [
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(ids))
                for ids, size in zip((a, b), sizes)
            ]
            columns = [pa.array([row["doc_id"]] * n, pa.int64()), pa.array(range(n), pa.int32()), *sides]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "group", "a", "b"])

    return aligned.mapInArrow(expand, "doc_id bigint, group int, a array<int>, b array<int>")


def _links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """The linked ids of a text's groups, each pair as one number."""
    return (a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32) | b[np.cumsum(b_sizes) - 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the result of ``align_texts``: ``a_id``, ``b_id``, ``links`` and ``best``.

    ``best`` marks the pairs that no other link of the same ``b_id`` outnumbers. As both tokens of
    a pair end together, the shorter one's bytes end the longer one. So there are no more pairs
    than the bytes of both vocabularies, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "tokens", SLICE_BYTES)):
            pairs, links = np.unique(np.concatenate([_links(*unpacked(r)) for r in part.to_pylist()]), return_counts=True)
            columns = [pairs >> 32, pairs & 0xFFFFFFFF, links]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a_id", "b_id", "links"])

    found = aligned.mapInArrow(freeing(count), "a_id bigint, b_id bigint, links bigint")
    found = found.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    return found.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b_id")))


class _GroupText:
    """Writes the groups of a text as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int) -> None:
        self.size = size
        names = [str(i) for i in range(size)]
        self.words = np.array([n + mark for mark in ",|;" for n in names], dtype=object)

    def __call__(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
        words = np.empty(len(a) + len(b), np.int64)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        for ids, sizes, ends, before, mark in ((a, a_sizes, a_ends, b_ends - b_sizes, 1), (b, b_sizes, b_ends, a_ends, 2)):
            own = ids.copy()
            own[ends - 1] += mark * self.size
            words[np.arange(len(ids)) + np.repeat(before, sizes)] = own
        return "".join(self.words[words].tolist())[:-1]


def alignment_summary(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Numbers of tokens, groups and links per document, how usual its links are, and a digest of its groups.

    ``counts`` is the result of ``link_counts``, which the vocabularies bound; every executor gets it whole.
    """
    table = counts.toPandas()
    a_id, b_id, links, best = (table[c].to_numpy(np.int64) for c in ("a_id", "b_id", "links", "best"))
    pairs = (a_id << 32) | b_id
    order = np.argsort(pairs)
    known = aligned.sparkSession.sparkContext.broadcast((pairs[order], links[order], best[order]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        write = _GroupText(1)
        for part in (part for batch in batches for part in slices(batch, "tokens", SLICE_BYTES)):
            rows = []
            for row in part.to_pylist():
                groups = unpacked(row)
                size = 1 + max(ids.max(initial=0) for ids in groups[:2])
                if size > write.size:
                    write = _GroupText(int(size))
                at = np.searchsorted(pairs, _links(*groups))
                digest = hashlib.sha256(write(*groups).encode()).hexdigest() if len(at) else ""
                n = [row[c] for c in names[:4]]
                rows.append((*n, len(at), int(best[at].sum()), int(links[at].sum()), digest))
            types = [pa.int64()] * 7 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = ", ".join(f"{c} bigint" for c in names[:-1]) + ", groups_sha256 string"
    return aligned.mapInArrow(freeing(summarise), schema)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' ids line up in all documents, and how usual the links of each are corpus-wide."""
    sources = [tokens.vocabulary(name) for name in (BYTE_VOCABULARY, PIECE_MODEL)]
    aligned = stored(align_texts(read_table(spark, root, "documents"), *sources), "aligned")
    return alignment_summary(aligned, link_counts(aligned))
