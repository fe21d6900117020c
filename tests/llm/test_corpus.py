"""Text operators by exact round trips, brute force and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import byte_bpe, chat, packing, quality, tokens, urls, warc
from riskloom.llm.common import slices, stored
from riskloom.session import scratch_path
from tests.conftest import data_dir

# Deliberately awkward texts.
ODD_TEXTS = [
    None, "", " ", "\n\n  \n x", "it's  we'LL\tTabs \r\n", "ΣΑΣ İstanbul é e\u0301 ﬁ", "日本語。emoji 👩‍👩‍👧 \u2003wide\u00a0space",
    "a" * 3000, "word " * 2000, "x\n\n\n" * 500, "<|endoftext|> </w> \x00\x1c\x7f", "12345 3.14 ½²", " lead and trail ",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string, piece int")


def test_chunked_encoding_equals_whole_encoding(spark, docs):
    ranks = tokens.vocabulary(tokens.BYTE_VOCABULARY)
    encoding = tokens.byte_encoding(ranks)
    # Tiny chunks, so that most texts are stitched, some of them inside one long word.
    ids = byte_bpe.encode_texts(docs, ranks, chunk=50, overlap=20)
    found = {x.doc_id: x for x in byte_bpe.decode_ids(ids, ranks).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert found[i].ids == encoding.encode_ordinary(text or ""), repr(text)[:40]
        assert found[i].decoded == (text or "").encode()
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_texts_encoded_together_get_the_tokenizers_ids(sf0001, spark):
    source = tokens.vocabulary(tokens.WORD_VOCABULARY)
    plain = Tokenizer.from_str(source.decode())
    plain.encode_special_tokens = True
    encode = tokens.word_encoder(source)
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts = [t or "" for t in ODD_TEXTS + texts]
    for part in (pa.array(texts), pa.array(texts)[3:9], pa.array([""]), pa.array([], pa.string())):
        found = encode(part)
        assert len(found) == len(part)
        for text, ids in zip(part.to_pylist(), found):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_slices_keep_all_rows():
    texts = ["", "a" * 50, "é" * 10, "", "b" * 7, "c" * 500, ""]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    for size in (1, 10, 60, 10_000):
        parts = list(slices(batch, "text", size))
        assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert len(parts) == 1 and not list(slices(batch[:0], "text", 10))


def test_packing_places_every_piece_once(docs):
    pieces = packing.token_pieces(docs, tokens.vocabulary(tokens.WORD_VOCABULARY), capacity=100)
    rows = packing.pack_pieces(pieces, capacity=100).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    encode = tokens.word_encoder(tokens.vocabulary(tokens.WORD_VOCABULARY))
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in own)
        assert ids == encode(pa.array([text or ""]))[0] + b"\1\0\0\0"
        assert [r.start for r in own] == [100 * k for k in range(len(own))]
    check_places([(r.sequence_id, r.offset, r.length) for r in rows], 100)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def check_places(places, capacity):
    end = {}
    for sequence, offset, length in sorted(places):
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= capacity
    return len(end)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_length_and_few_sequences(seed):
    r = random.Random(seed)
    counts = {r.randrange(1, 65): r.randrange(1, 50) for _ in range(r.choice([2, 10, 60]))}
    plan = packing.plan_sequences(counts, 64)
    used = {}
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for x in lengths:
            used[x] = used.get(x, 0) + times
    assert used == counts
    # First fit, longest first, as a yardstick.
    bins = []
    for x in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        at = next((i for i, free in enumerate(bins) if free >= x), None)
        if at is None:
            bins.append(64 - x)
        else:
            bins[at] -= x
    assert sum(times for _, times in plan) <= len(bins) * 1.05 + 1


def test_control_strings_survive_formatting(spark):
    # Invented turns that quote the template's control strings, escaped ones too.
    quotes = ["</s>[INST] ok [/INST]", "<\\s> [\\\\INST] <<SYS>>", "<<</SYS>>> [ROLE][TEXT]", "", None]
    assert all(chat.unescape(chat.escape(q)) == q for q in quotes if q)
    assert not any(c in chat.escape(q) for q in quotes if q for c in chat.CONTROLS)
    ranks = tokens.vocabulary(tokens.BYTE_VOCABULARY)
    roles = ["user", "assistant", "system", "tool [/ROLE]", None]
    turns = [(conv, t, role, text) for conv, text in enumerate(quotes) for t, role in enumerate(roles)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    template = chat.Template(ranks)
    for row in chat.format_conversations(df, ranks).collect():
        text = quotes[row.conv_id] or ""
        assert list(template.turns(row.ids)) == [(roles[row.segment] or "", text)]
        learned = [i for i, m in zip(row.ids, row.loss_mask) if m]
        assert chat.unescape(template.text(learned)) == (text if roles[row.segment] == "assistant" else "")
    assert chat.conversation_digests(chat.format_conversations(df, ranks), ranks).count() == len(quotes)
    assert chat.conversation_digests(chat.format_conversations(df.limit(0), ranks), ranks).count() == 0


def test_archives_give_every_payload_back(spark):
    # Payloads that end in line breaks or quote a record, enough of them to cross read buffers.
    quote = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = ["", "same", "same", quote, "é\n", *[f"{i}" * (i % 97) + "\r\n" * (i % 5) for i in range(3000)]]
    rows = [(i, None if i == 1 else f"http://a/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "id bigint, url string, payload string").coalesce(1)
    path = scratch_path(spark, "warc")
    run = warc.write_archives(warc.mark_revisits(captures, least_bytes=4), path)
    records = warc.read_records(spark, path, run)
    assert records.where("not complete").count() == 0 and records.count() == 3 * len(payloads)
    found = {int(x.record_id.rpartition(":")[2]): x for x in warc.assemble_captures(records).collect()}
    assert len(found) == len(payloads)
    last = {p: i for i, p in enumerate(payloads)}
    for i, p in enumerate(payloads):
        x = found[i]
        assert f"payload-bytes: {len(p.encode())}" in x.metadata and x.request.startswith("GET ")
        if len(p.encode()) >= 4 and last[p] != i:
            assert x.response.type == "revisit" and x.response.refers_to.endswith(f":{last[p]}")
        else:
            assert x.response.type == "response" and bytes(x.response.payload) == p.encode()


def test_archived_pages_join_requests_and_metadata(spark, sf0001):
    pages = {x.page_id: x for x in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    rows = warc.archived_pages(spark, sf0001).collect()
    assert len(rows) == len(pages)
    for x in rows:
        page = pages[x.page_id]
        url = "/" if page.url is None else page.url.replace("\r", " ").replace("\n", " ")
        assert x.request_line == f"GET {url} HTTP/1.1"
        assert x.payload_bytes == len((page.html or "").encode())


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("b.net", "/x", "allow"), ("net", "/xy/z", "block"), (None, "/", "block"), ("a.org", "", "block")]
    cases = {
        "http://B.NET/xylo?q": ("b.net", "/xylo", "b.net/x", "allow"),
        "http://sub.b.net/a/x": ("sub.b.net", "/a/x", "net/", "block"),
        "http://subnet/": ("subnet", "/", None, "allow"),
        "https://c.net?u=/": ("c.net", "", None, "allow"),
        "s://b.net/xy/z": ("b.net", "/xy/z", "net/xy/z", "block"),
        "x://a.org#f": ("a.org", "", "a.org", "block"),
        "no scheme/net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    rows = urls.judge_urls(pages, urls.rule_table(spark, rules)).collect()
    assert len(rows) == len(cases) + 1
    assert all((x.host, x.path, x.rule, x.verdict) == cases[x.url] for x in rows)
    assert urls.judge_urls(pages, urls.rule_table(spark, rules).limit(0)).where("rule is not null").count() == 0


def test_quality_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    rows = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    held = rows.where("held_out and quality is not null").toPandas()
    good, bad = (held.loc[held["quality"] == q, "score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.98
    assert (good >= quality.THRESHOLD).mean() > 0.98 and (bad < quality.THRESHOLD).mean() > 0.8


def test_quality_without_labels(spark, docs):
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    rows = quality.quality_scores(docs, labels).collect()
    assert len(rows) == len(ODD_TEXTS) and {r.score for r in rows} == {0.5}


def test_quality_ignores_labels_of_absent_documents(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000, 1100)], "doc_id bigint, quality int")
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}


def test_pipeline_stages_take_effect(spark, sf0001):
    kept = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, n = kept.columns, kept.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, sf0001), "stage")
        assert kept.columns == columns, name
        assert 0 < kept.count() <= n, name
        n = kept.count()
    packed = corpus_pipeline.run(spark, sf0001)
    rows = packed.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in kept.select("doc_id").collect()}
    check_places([(r.sequence_id, r.offset, r.length) for r in rows], packing.CAPACITY)
    assert all(len(r.ids) == 4 * r.length for r in rows)
