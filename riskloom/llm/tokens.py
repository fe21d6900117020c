"""Tokenizers from public vocabulary files, for use inside Spark tasks.

Files are read on the driver and travel with the job, so executors need no
copy. ``TOKENIZER_DIR`` names the default folder.
"""

from __future__ import annotations

import array
import base64
import functools
import json
import os
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words kept per Python worker; a full cache starts anew.
CACHED_WORDS = 400_000


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder`` or ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def byte_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Byte-level BPE of a rank file."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


class _Words(dict):
    """Ids of pre-tokens, as little-endian 32-bit integers, filled on demand."""

    def __init__(self, model) -> None:
        self.model = model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array.array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
        return ids


@functools.cache
def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one visible character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Chunks:
    """Ids of texts between spaces, each different one encoded once per call."""

    def __init__(self, tokenizer: Tokenizer, pattern: str) -> None:
        self.words = _Words(tokenizer.model)
        self.split = regex.compile(pattern).findall
        self.letters = byte_letters()

    def ids(self, chunk: str) -> bytes:
        # Unlike str.lower, the tokenizer has one lower-case sigma.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = self.split(text)
        if not text.isascii() or not text.isprintable():
            words = ["".join(map(self.letters.__getitem__, w.encode())) for w in words]
        return b"".join([self.words[w] for w in words])

    def __call__(self, texts: pa.Array) -> list[bytes]:
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        chunks = parts.flatten().dictionary_encode()
        ids = pa.array(map(self.ids, chunks.dictionary.to_pylist()), pa.large_binary()).take(chunks.indices)
        # The ids of all texts now follow each other in one buffer.
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.cumsum([0, *pc.list_value_length(parts).to_pylist()])]
        data = memoryview(ids.buffers()[2] or b"")
        return [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=4)
def word_encoder(source: bytes) -> Callable[[pa.Array], list[bytes]]:
    """A function from an array of texts to their ids as little-endian unsigned 32-bit integers.

    Gives what the ``tokenizers`` library gives without special tokens. If the
    file describes a lower-case byte-level vocabulary that drops white space, texts
    between spaces are independent of each other, and equal ones are encoded together;
    any other file is applied to the whole text.
    """
    tokenizer = Tokenizer.from_str(source.decode())
    tokenizer.encode_special_tokens = True
    spec = json.loads(source)
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and steps[1]["pattern"] == {"Regex": r"\s+"}
        and [(p["type"], p.get("behavior")) for p in parts] == [("Split", "Removed"), ("ByteLevel", None)]
        and parts[0]["invert"]
    ):
        return _Chunks(tokenizer, parts[0]["pattern"]["Regex"])

    def encode(texts: pa.Array) -> list[bytes]:
        found = (tokenizer.encode(t, add_special_tokens=False).ids for t in texts.to_pylist())
        return [array.array("I", ids).tobytes() for ids in found]

    return encode
