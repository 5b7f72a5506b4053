"""Phrase mining, vector links and ranked search against brute force on small tables.

All texts and vectors are made up for these tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scriptorium.llm import phrases, search, vectors


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["La", "sala", "di", "lettura", "è", "chiusa", "archivio", "carta\tblu", "più  tardi", "n.", "1650", "Sì!"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += ["la sala di lettura", "LA SALA DI LETTURA, la sala"] * 20 + [None, "", " \t\n", "...", "x" * 5000]
    rows = [(i, t, [None, "it", "und", "de"][i % 4], "clash", i) for i, t in enumerate(texts)] + [(None, "la sala", "it", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, a int")


def _phrase_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang if row.lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def _collocations(rows, least, listed):
    counts, totals = _phrase_counts(rows)
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and " " in p}
        inside = {" ".join(w[i:i + m]) for p, a in found.items() for w in [p.split(" ")] for m in range(2, len(w))
                  for i in range(len(w) - m + 1) if 100 * a >= 80 * found[" ".join(w[i:i + m])]}
        scored = []
        for phrase in found.keys() - inside:
            w = phrase.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((2_000_000 * found[phrase] // (l + r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -found[phrase], phrase.encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:listed], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("least, listed", [(3, 40), (30, 2000), (1, 2000)])
def test_collocations_equal_a_full_count(docs, least, listed):
    got = sorted(map(tuple, phrases.collocations(docs, least, listed).collect()))
    assert got == sorted(_collocations(docs.collect(), least, listed))
    assert got


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(5)
    keys = np.concatenate((rng.integers(0, 50, 2000), rng.integers(50, 100_000, 20_000))).astype(np.uint64)
    rng.shuffle(keys)
    summary = phrases.Summary(capacity=len(keys) // 30 + 1, threshold=30)
    for block in np.array_split(keys, 40):
        summary.merge(*np.unique(block, return_counts=True))
    every, counts = np.unique(keys, return_counts=True)
    assert set(every[counts >= 30].tolist()) <= set(summary.survivors().tolist())
    assert len(summary.keys) <= summary.capacity and 0 < summary.lowered < 30


def test_phrases_of_an_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).collect() == []


def _best(rows, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
    counted = [(row.doc_id, Counter(terms(row.text))) for row in rows]
    n_docs = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    for item, text in items.items():
        scored = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) & c.keys())
            if score and doc is not None:
                scored.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize("k", [1, 7, 500])
def test_search_equals_scoring_every_document(spark, docs, k, monkeypatch):
    monkeypatch.setattr(search, "_TREE_TERMS", 6)  # several trees
    items = {i: text for i, text in enumerate(
        ["La sala di lettura", "1650", "archivio carta", "nessuno", "", "più tardi, n. 1650", *["sala è chiusa"] * 9])}
    table = spark.createDataFrame([(i, t, "clash") for i, t in items.items()] + [(3, None, None), (0, items[0], None)],
                                  "item_id long, text string, score string")
    assert sorted(map(tuple, search.search_documents(docs, table, k).collect())) == sorted(_best(docs.collect(), items, k))


def test_search_without_documents_or_terms(spark, docs):
    items = spark.createDataFrame([(1, "sala")], "item_id long, text string")
    assert search.search_documents(docs.limit(0), items).collect() == []
    assert search.search_documents(docs, items.selectExpr("item_id", "'...' as text")).collect() == []
    assert search.search_documents(docs, items.limit(0)).collect() == []


def _clusters(rng):
    """Near copies around a few centres, a chain whose ends are far apart, and strangers."""
    centres = rng.normal(size=(6, 48))
    near = [c + rng.normal(size=48) * spread for c in centres for spread in (0.02, 0.05, 0.1, 0.2) for _ in range(25)]
    a, b = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
    chain = [math.cos(t) * a + math.sin(t) * b for t in np.arange(0, 1.5, 0.25)]
    return [*near, *chain, *rng.normal(size=(200, 48))]


@pytest.mark.parametrize("chunk", [2048, 16])
def test_links_of_vectors_equal_all_cosines(spark, chunk, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", chunk)  # 16: buckets are cut into chunks
    rng = np.random.default_rng(3)
    values = [v.tolist() for v in _clusters(rng)]
    values += [values[0], [x * 4 for x in values[0]], values[0]]
    matrix = np.array(values) / np.linalg.norm(values, axis=1)[:, None]
    links = (matrix @ matrix.T >= 0.95) & ~np.eye(len(values), dtype=bool)
    component = np.arange(len(values))
    for _ in values:
        component = np.minimum(component, np.where(links, component, len(values)).min(axis=1))
    odd = [None, [], [0.0] * 48, [None] + values[0][1:], [math.nan] * 48, [math.inf] + values[0][1:], [1.0], [1.0, 1.0]]
    rows = [(i, v, 1, "clash") for i, v in enumerate([*values, *odd])] + [(None, values[0], 1, None), (0, values[0], 2, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int, node string")
    got = vectors.near_duplicates(table).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: r for r in got if r.vec_id is not None}
    assert [(found[i].n_links, found[i].component_id) for i in range(len(values), len(values) + len(odd))] == [
        (0, i) for i in range(len(values), len(values) + len(odd))]
    n_links = np.array([found[i].n_links for i in range(len(values))])
    assert (n_links <= links.sum(axis=1)).all() and n_links.sum() >= 0.97 * links.sum()
    assert np.mean([found[i].component_id == component[i] for i in range(len(values))]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_vectors_of_an_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
