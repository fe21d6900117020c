"""Duplicate finders against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import common, embeddings, exact, jaccard, spans

DOCS = "doc_id bigint, text string, keep_id string, key int"


def docs_of(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def prose(random_source, n):
    return [f"w{random_source.randrange(5000)}" for _ in range(n)]


def test_connected_components_match_brute_force(spark):
    r = random.Random(3)
    links = [(r.randrange(200), r.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(200, 240)]
    links += [(7, 7)]
    found = dict(map(tuple, common.connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()))
    root = components(241, links)
    joined = {x for a, b in links if a != b for x in (a, b)}
    assert found == {x: root[x] for x in joined}


def test_exact_duplicates(spark):
    long = "long text " * 20_000
    texts = [
        (1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, "  "), (7, long), (8, long + "x"), (9, long[:-2] + "u "),
        (10, long.replace(" ", "\n")), (11, "c"), (11, "c"), (None, "c"), (12, "a\u00a0b"), (13, "ä" * 40), (14, "ä" * 40),
    ]
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs_of(spark, texts)).collect()}
    assert rows == {
        (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True),  # the one with the most characters stays
        (4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True),
        (7, 7, 2, True), (8, 8, 1, True), (9, 9, 1, True), (10, 7, 2, False),
        (11, None, 3, False), (None, None, 3, True), (12, 12, 1, True), (13, 13, 2, True), (14, 13, 2, False),
    }


@pytest.mark.parametrize("operator", [exact.exact_duplicates, jaccard.near_duplicates, spans.remove_repeated_spans])
def test_empty_tables_and_null_rows(spark, operator):
    assert operator(docs_of(spark, [])).count() == 0
    assert operator(docs_of(spark, [(None, None), (1, None)])).count() == 2


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(5)
    texts = [(i, " ".join(prose(r, 60))) for i in range(30)]
    for i in range(30, 150):  # copies with a few words changed, some of them on the threshold
        words = texts[i % 10][1].split()
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = "changed"
        texts.append((i, " ".join(words)))
    texts += [(150, None), (151, ""), (152, "two words"), (153, "Two  WORDS"), (154, "two")]
    grams = []
    for _, t in texts:
        w = (t or "").lower().split()
        grams.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = lambda a, b: bool(a | b) and len(a & b) >= 0.8 * len(a | b)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near(grams[i], grams[j])]
    root = components(len(texts), links)
    # Small blocks, so that groups span several of them.
    found = {x.doc_id: x for x in jaccard.near_duplicates(docs_of(spark, texts), block=8).collect()}
    assert {i: x.class_id for i, x in found.items()} == dict(enumerate(root))
    assert {i: x.n_links for i, x in found.items()} == {i: sum(i in p for p in links) for i in range(len(texts))}
    assert all(x.kept == (x.class_id == i) for i, x in found.items())


def test_pruning_keeps_likely_pairs_only():
    least = jaccard.least_matches(0.8)
    assert list(least) == sorted(least) and all(0.4 * n < m < 0.8 * n for n, m in least.items())
    base = np.arange(125, dtype=np.uint16)
    far = base.copy()
    far[::2] = 9999
    near = base.copy()
    near[::10] = 8888
    assert jaccard.candidate_roots(np.stack([base, far, near]), least).tolist() == [0, 1, 0]


def test_repeated_spans(spark):
    r = random.Random(7)
    sentence = lambda: " ".join(prose(r, 9)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(7))
    own = [[sentence() for _ in range(4)] for _ in range(5)]
    slogan = "Buy now. Pay later. Be happy."  # repeated, but short
    texts = [
        (1, " ".join([*own[0], passage, slogan])),
        (2, " ".join([own[1][0], passage, *own[1][1:]])),
        (3, "\n".join([*own[2], slogan])),
        (4, " ".join([passage, own[3][0], passage])),
        (5, " ".join(own[4])),
        (6, None),
    ]
    found = {x.doc_id: x for x in spans.remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert found[1].text == texts[0][1] and found[3].text == texts[2][1] and found[5].text == texts[4][1]
    assert found[2].text == " ".join(own[1]) and found[2].removed_sentences == 7
    assert found[4].text.strip() == own[3][0] and found[4].removed_sentences == 14
    assert found[6].text is None and found[1].keep_id == "x"


def test_a_passage_repeated_in_one_document_stays_once(spark):
    r = random.Random(8)
    passage = " ".join(" ".join(prose(r, 12)) + "." for _ in range(5))
    found = spans.remove_repeated_spans(docs_of(spark, [(1, f"{passage} Between. {passage}")])).first()
    assert found.text == f"{passage} Between. "


def test_passages_of_few_sentences_or_inside_one_go(spark):
    r = random.Random(9)
    words = lambda n: " ".join(prose(r, n))
    two = f"{words(26)}. {words(27)}."
    inside = words(40)
    edges = f"{words(9)}. {words(12)}. {words(12)}. {words(12)}. {words(9)}"  # three whole sentences between two cut ones
    short = words(29)
    own = [words(8) for _ in range(12)]
    texts = [
        (1, f"{own[0]} {two} {own[1]} {inside} {own[2]} {edges} {own[3]} {short} {own[4]}"),
        (2, f"{own[5]} {two} {own[6]}"),
        (3, f"{own[7]} {inside.upper()}\n{own[8]} {short}"),
        (4, f"{own[9]} {edges} {own[10]}"),
        (5, "again " * 100),
    ]
    found = {x.doc_id: x.text for x in spans.remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert found == {
        1: texts[0][1],
        2: f"{own[5]} {own[6]}",
        3: f"{own[7]} {own[8]} {short}",
        4: f"{own[9]} {own[10]}",
        5: "again " * 30,
    }


def test_passages_without_spaces_go(spark):
    r = random.Random(10)
    signs = lambda n: "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(n))  # made-up text
    passage = "".join(signs(14) + "。" for _ in range(4))
    inside, own = signs(45), [signs(20) + "。" for _ in range(5)]
    texts = [(1, own[0] + passage + own[1] + inside), (2, own[2] + passage + own[3]), (3, signs(9) + inside + own[4])]
    found = {x.doc_id: x for x in spans.remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert found[1].text == texts[0][1] and found[3].text == texts[2][1].replace(inside, "")
    assert found[2].text == own[2] + own[3] and found[2].removed_sentences == 4


def test_sentences_join_to_the_text():
    for text in ("", "\n\nA. B!\n C?  ", "no end", "a.b. c\n", "。！ x", "。あ。い！？う"):
        assert "".join(spans.sentences(text)) == text


def test_embedding_links_match_brute_force(spark):
    r = np.random.default_rng(2)
    base = r.normal(size=(6, 24))
    vectors = np.concatenate([base[i % 6] + r.normal(size=24) * r.choice([0.02, 0.1, 0.2]) for i in range(240)]).reshape(-1, 24)
    labels = [int(i % 3 == 0) for i in range(240)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    rows += [(240 + i, v, 0) for i, v in enumerate(odd)] + [(250, rows[0][1], None), (251, [1.0, 2.0], 0), (252, [2.0, 4.0], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {x.vec_id: x for x in embeddings.near_duplicate_vectors(df, block=16).collect()}
    assert len(found) == len(rows) and links
    assert [found[i].n_links for i in range(240)] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(240)] == components(240, links)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in [*range(240, 246), 250])
    assert found[252].component_id == 251 and not found[252].kept
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [exact.drop_exact_duplicates, jaccard.drop_near_duplicates, spans.drop_repeated_spans])
def test_rows_that_share_an_id_keep_each_text_once(spark, stage):
    r = random.Random(9)
    one, two, three = (" ".join(prose(r, 60)) for _ in range(3))
    texts = [(1, one), (1, two), (1, two), (2, one), (None, three), (None, three), (3, two)]
    docs = docs_of(spark, texts)
    for rows in (docs, common.stored(docs.repartition(4), "test-rows")):
        kept = stage(spark, rows, "")
        assert kept.columns == ["doc_id", "text", "keep_id", "key"]
        assert sorted(r.text for r in kept.collect()) == sorted([one, two, three])


def test_rows_of_files_keep_their_numbers(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").repartition(7)
    assert not common._reads_files(docs)
    files = common.stored(docs, "test-rows")
    assert common._reads_files(files)
    rows, row = common.numbered(files)
    again = rows.where("length(text) > 500").select("doc_id", F.col(row).alias("again"))
    same = rows.select("doc_id", row, "text").join(again, "doc_id")
    assert same.count() > 0 and same.where(F.col(row) != F.col("again")).count() == 0
    assert rows.select(row).distinct().count() == docs.count()

