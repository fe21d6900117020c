"""Line removal, tokenizer alignment and fill-in-the-middle texts against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import alignment, fill_middle, repeated_lines, tokens

# Deliberately awkward texts.
ODD_TEXTS = [
    None, "", " ", "\n\n \n x", "it's  we'LL\tTabs \r\n", "ΣΑΣ İstanbul é ﬁ", "日本語。emoji 👩‍👩‍👧  wide space",
    "a" * 3000, "word " * 2000, "x\n\n\n" * 500, "<|endoftext|> </s> <s> <0x41> \x1c\x7f", "lower ▁ block", "a<P>b", "<S", "P>", " lead ",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_follows_its_digest(spark):
    texts = ODD_TEXTS + [f"{'é<' * (i % 7)}text {i} 語" for i in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "again", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    found = fill_middle.fill_in_middle(docs)
    found = found.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    forms = Counter()
    for (doc_id, text, _), row in zip(rows, found):
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (row.doc_id, row.n) == (doc_id, len(text))
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert row.restored == text
        forms[row.form] += 1
    assert len(forms) == 3
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(docs, sentinels=("<P>", "<<S>", "<M>"))


def test_characters_of_a_slice():
    texts = pa.array(["ab", "é語", "", None, "👩x"])
    for part in (texts, texts[1:4], texts[2:3], pa.array([], pa.string())):
        assert fill_middle.characters(part).to_pylist() == [list(t or "") for t in part.to_pylist()]


def test_repeated_lines_like_brute_force(spark):
    rng = random.Random(5)
    white = " \t\n\x0b\x0c\r"
    lines = [f"Line {i} of the common footer é" for i in range(12)] + ["short", "", "x" * 19, "é" * 20, "É" * 20, " " * 20]
    odd = lambda x: rng.choice(["", " ", "\t\r", "\x0b"]) + (x.upper() if x.isascii() and rng.random() < 0.5 else x) + rng.choice(["", "\x0c "])
    rows = [(i, "\n".join(odd(rng.choice(lines)) for _ in range(rng.randrange(9))), i, "n") for i in range(60)]
    rows += [(60 + i, t, i, None) for i, t in enumerate(ODD_TEXTS)] + [(5, lines[0], 1, "same id"), (None, lines[1] + "\n" + lines[2], 1, "no id")]
    rows += [(200, "only here and twice, in a long line\nonly here and twice, in a long line", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines int, doc string")

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    number = lambda doc_id: -1 if doc_id is None else doc_id
    keys = lambda text: [x.strip(white).translate(lower) for x in (text or "").split("\n")]
    holders: dict[str, set[int]] = {}
    for doc_id, text, *_ in rows:
        for k in keys(text):
            holders.setdefault(k, set()).add(number(doc_id))
    want = Counter()
    for doc_id, text, _, doc in rows:
        parts = (text or "").split("\n")
        kept = [x for x, k in zip(parts, keys(text)) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == number(doc_id)]
        want[doc_id, None if text is None else "\n".join(kept), doc, len(parts), len(parts) - len(kept)] += 1
    # A small filter suspects nearly everything, which must change nothing.
    for bits in (1 << 19, 1 << 22):
        found = repeated_lines.remove_repeated_lines(docs.repartition(5), filter_bits=bits)
        assert found.columns == ["doc_id", "text", "doc", "n_lines", "n_dropped"]
        assert Counter(tuple(r) for r in found.collect()) == want
    assert sum(k[-1] * n for k, n in want.items()) > 50
    assert repeated_lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_filters_find_every_repeat():
    digests = [hashlib.md5(str(i).encode()).digest() for i in range(4000)]
    one, two = (repeated_lines.SeenTwice(1 << 19) for _ in range(2))
    one.add(digests[:2000] + digests[:10])
    one.add(digests[10:20])
    two.add(digests[1900:])
    repeated_lines.merged(one.once, one.again, two.once, two.again)
    found = one.suspects(digests)
    assert found[:20].all() and found[1900:2000].all()
    assert found.sum() < 150


def aligned_by_hand(text: str | None, a, b, byte_of: dict[str, int]):
    """Tokens with their last bytes, from both libraries themselves."""
    if not text:
        return None
    left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if any(b"".join(x for _, x in side) != b" " + text.encode() for side in (left, right)):
        return None
    ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), [i for i, _ in side])) for side in (left, right)]
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for e, i in side.items() if last < e <= end] for side in ends])
        last = end
    return groups


def test_alignment_like_both_libraries(spark):
    texts = ODD_TEXTS + ["The quick brown fox jumped over the lazily sleeping dog.", "Übergrößenträger, naïve façade"] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, a int")
    sources = [tokens.vocabulary(n) for n in (alignment.BYTE_VOCABULARY, alignment.PIECE_MODEL)]
    aligned = alignment.align_texts(docs.repartition(3), *sources)
    found = {r.doc_id: r for r in alignment.alignment_summary(aligned, alignment.link_counts(aligned)).collect()}

    a, b = Tokenizer.from_str(sources[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=sources[1])
    a.encode_special_tokens = True
    byte_of = {c: n for n, c in tokens.byte_letters().items()}
    groups = [aligned_by_hand(t, a, b, byte_of) or [] for t in texts]
    links = Counter((g[0][-1], g[1][-1]) for own in groups for g in own)
    most = {y: max(n for (_, z), n in links.items() if z == y) for _, y in links}
    for i, own in enumerate(groups):
        counts = [(links[g[0][-1], g[1][-1]], most[g[1][-1]]) for g in own]
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in own)
        assert tuple(found[i]) == (
            i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(own),
            sum(n == top for n, top in counts), sum(n for n, _ in counts), sha(shown) if own else "",
        ), texts[i]
    listed = alignment.token_groups(aligned).orderBy("doc_id", "group").collect()
    assert [(r.doc_id, [r.a, r.b]) for r in listed] == [(i, g) for i, own in enumerate(groups) for g in own]
    assert not groups[0] and not groups[11] and len(groups[7]) > 1
    empty = alignment.align_texts(docs.limit(0), *sources)
    assert alignment.alignment_summary(empty, alignment.link_counts(empty)).count() == 0
