"""Operators on whole corpora, on small made-up documents."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loyalspark.functions.components import connected_components
from loyalspark.llm import near_duplicates, packing, repeated_spans, search

RNG = np.random.default_rng(3)


def prose(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" + "." * (i % 9 == 8) for i, x in enumerate(rng.integers(0, 5000, n)))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(200, 1)
    near = [base.replace(base.split()[i], "changed") for i in (20, 90, 150)]
    texts = [base, *near, base, prose(200, 2), None, "", "few words", "few words", prose(9000, 5)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] + [(None, base, "x")], "doc_id long, text string, class_id string")


def test_weighted_signatures_estimate_similarity():
    a = {k: int(w) for k, w in enumerate(RNG.integers(1, 9, 300))}
    b = {k: max(1, w + int(RNG.integers(-2, 3))) for k, w in a.items() if k > 40} | {k + 999: 2 for k in range(20)}
    want = sum(min(a.get(k, 0), b.get(k, 0)) for k in a | b) / sum(max(a.get(k, 0), b.get(k, 0)) for k in a | b)
    text = np.array([0] * len(a) + [1] * len(b))
    element = near_duplicates.mix(np.array([*a, *b], "uint64") + np.uint64(9))
    s = near_duplicates.bag_min_hash(text, element, np.array([*a.values(), *b.values()]), 2, 10_000)
    assert abs((s[0] == s[1]).mean() - want) < 0.02


def test_near_duplicate_classes(docs):
    got = Counter((r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(docs).collect())
    assert got == Counter({(0, 0): 2, (1, 0): 1, (2, 0): 1, (3, 0): 1, (4, 0): 1, (5, 5): 1, (6, 6): 1, (7, 6): 1,
                           (8, 8): 1, (9, 8): 1, (10, 10): 1, (None, 0): 1})
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 900L, 950L"))
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 950: 900}


def test_shared_passages_stay_once(spark):
    passage = "The first shared sentence has some words. The second one has a few more of them. The third one ends it."
    texts = [f"Opening line here.\n{passage}\nClosing line here.", f"Another start is this. {passage} Another end is that.",
             None, "", f"{passage} {passage}", "Short. Text."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, removed int")
    out = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert out == {0: texts[0], 1: "Another start is this. Another end is that.", 2: None, 3: "", 4: "", 5: "Short. Text."}


def test_passages_are_cut_only_from_the_text_that_repeats_them(spark):
    passage = "The first shared sentence has some words. The second one has a few more of them. The third one ends it."
    unique = "Nothing in this text is found in others, so every word of it has to stay where it is now. " * 2
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} Tail."), (2, unique), (2, unique)], "doc_id long, text string")
    out = sorted((r.doc_id, r.text) for r in repeated_spans.remove_repeated_spans(docs).collect())
    assert out == sorted([(1, passage), (2, "Tail."), (2, unique), (2, unique)])


def test_very_long_text_is_searched_whole(spark):
    passage = "One shared sentence is here. A second shared sentence follows. The third shared sentence ends."
    filler = " ".join(f"Line {i} is like no other." for i in range(250_000))
    docs = spark.createDataFrame([(1, f"Start. {passage}"), (2, f"{filler} {passage}")], "doc_id long, text string")
    assert repeated_spans.remove_repeated_spans(docs).where("doc_id = 2").first().text == f"{filler} "


def test_packing_is_gapless_and_whole(spark):
    lengths = [int(x) for x in RNG.integers(1, 100, 400)] + [100] * 5
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for b in bins.values():
        at = 0
        for offset, length in sorted(b):
            assert offset == at
            at += length
        assert at <= 100
    assert len(bins) <= max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths)) * 1.03 + 1  # neither bound can be beaten
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_search_is_exact(spark, docs):
    corpus = [(i, prose(60, i % 37) + f" {prose(40, 100 + i)}") for i in range(300)] + [(400, None), (401, "")]
    frame = spark.createDataFrame(corpus, "doc_id long, text string")
    got = defaultdict(list)
    for r in search.top_k(frame, frame.where("doc_id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.doc_id)
    counts = {i: Counter((t or "").split()) for i, t in corpus}
    df = Counter(w for c in counts.values() for w in c)
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)

    def score(q, d):
        n = sum(d.values())
        return round(sum(m * math.log(1 + (len(counts) - df[w] + 0.5) / (df[w] + 0.5)) * d[w] * 2.2
                         / (d[w] + 1.2 * (0.25 + 0.75 * n / mean)) for w, m in q.items() if w in d), 6)

    for q in (0, 100, 200):
        ranked = sorted((-score(counts[q], d), i) for i, d in counts.items() if score(counts[q], d) > 0)
        assert got[q] == [i for _, i in ranked[:5]]
    assert set(got) == {0, 100, 200}


def test_search_scores_only_documents_that_can_be_found(monkeypatch):
    # Made-up postings: terms from very common to rare, and a document that comes twice.
    rng = np.random.default_rng(8)
    n_docs, n_terms, k = 3000, 400, 5
    has = rng.random((n_docs, n_terms)) < 1 / np.arange(1.5, n_terms + 1)
    weights = np.where(has, rng.random((n_docs, n_terms)) + 0.5, 0)
    weights[7] = weights[2900]
    asked = [np.flatnonzero(has[i]) for i in range(0, n_docs, 10)]
    lists = pa.array([t.tolist() for t in asked], pa.list_(pa.int64()))
    q = search.Queries(pa.table({"doc_id": pa.array(range(len(asked)), pa.int64()), "terms": lists, "counts": lists}))
    q.weight = 1 + q.weight / n_terms
    scored, keep_best = [], search._keep_best
    monkeypatch.setattr(search, "_keep_best", lambda *a: (scored.append(len(a[2])), keep_best(*a)))
    top = np.full((len(asked), k), -np.inf), np.zeros((len(asked), k), "int64")
    for ids in np.array_split(np.arange(n_docs), 3):
        doc, term = np.nonzero(weights[ids])
        known = q.find(term)
        doc, term, known = doc[known >= 0], term[known >= 0], known[known >= 0]
        top = search.search_slice(q, ids, doc, known, weights[ids][doc, term], top, k)
    for i, terms in enumerate(asked):
        exact = np.round(weights[:, terms] @ (1 + terms / n_terms), 6)
        best = [d for d in np.lexsort((np.arange(n_docs), -exact))[:k] if exact[d] > 0]
        assert top[1][i][:len(best)].tolist() == best
        assert np.allclose(top[0][i][:len(best)], exact[best])
    assert sum(scored) < len(asked) * n_docs / 50


def test_pipeline_stages_keep_columns_and_take_effect(spark, tmp_path):
    # Few different words, so that trusted documents stand for the others.
    good = [" ".join(f"w{x}" for x in np.random.default_rng(i).integers(0, 12, 120)) for i in range(30)]
    rows = [(i, t + " Write to me@example.org now.", "en", "s", 0) for i, t in enumerate(good + good[:5])] + [
        (90, "too short", "en", "s", 0), (91, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    out = docs.collect()
    assert {r.doc_id for r in out} == set(range(30))
    assert all("<email>" in r.text and r.n_chars == len(r.text) for r in out)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(30))


def five_word_similarity(a, b):
    a, b = (Counter(zip(*(t.split()[i:] for i in range(5)))) for t in (a, b))
    return (a & b).total() / (a | b).total()


def test_links_between_classes_match_brute_force(spark):
    # Made-up copies of one text, each with two to four other words, so most pairs lie around 0.8.
    rng, base = np.random.default_rng(8), prose(200, 11).split()
    texts = []
    for i in range(70):
        words = list(base)
        for at in rng.choice(len(words), 2 + i % 3, replace=False):
            words[at] = f"other{i}x{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    keyed = near_duplicates.band_keys(docs.dropDuplicates(["doc_id"])).selectExpr(
        "doc_id as id", "doc_id as first", "copy", "keys", "sketch", "n_words").cache()
    # Every text in a class of its own, in each of its buckets.
    members = keyed.selectExpr("id", "explode(keys) as key", "id as class")
    got = near_duplicates.pairs_between_classes(members, keyed, docs)
    buckets = [set(r["keys"]) for r in keyed.orderBy("id").collect()]
    want = {(i, j) for i in range(70) for j in range(i) if buckets[i] & buckets[j]
            and five_word_similarity(texts[i], texts[j]) >= 0.8}
    found = [tuple(sorted((r.a, r.b), reverse=True)) for r in got.collect()]
    assert set(found) == want and len(found) == len(want) > 100


def test_different_texts_under_one_id_are_told_apart(spark):
    one, two = prose(200, 21), prose(200, 22)
    near = two.replace(two.split()[50], "changed")
    rows = [(5, one), (5, two), (5, two), (9, near), (7, one), (8, prose(200, 23))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, copy string")
    classes = {(r.doc_id, bytes(r.copy)): r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    digest = {t: hashlib.md5(t.encode()).digest() for _, t in rows}
    assert classes[5, digest[two]] == classes[9, digest[near]] != classes[5, digest[one]] == classes[7, digest[one]]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 3 and {r.text for r in kept} & {one} and len({r.text for r in kept} & {two, near}) == 1
