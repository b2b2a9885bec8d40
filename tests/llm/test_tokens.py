"""Token counts, source vocabularies and tokenizer alignment against brute
force, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loyalspark.llm import alignment, byte_bpe, source_divergence, token_counts

# Made-up texts: missing, empty, blank, repeated, very long, several scripts, control characters, special strings.
TEXTS = [None, "", " ", "  \n\n a  b\t c ", "one", "one", "it's a  test; code(x);\r\n\tend", "aaaaaaaaaaaaaaaaaaaaa" * 40,
         "école 日本語 🙂 don't  stop ½ ß İ", "a ▁ mark", "</s> <s> <|endoftext|> <0x41>", "nul \0 and \x1f here",
         "The quick brown fox, " * 3_000, "x" * 30 + "é" * 9, "Zwölf Äpfel ZWÖLF äpfel zwölf", "﻿  wide"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], ["a", "b"][i % 2], "extra") for i, t in enumerate(TEXTS)]
    rows += rows[4:7] * 3 + [(None, "one two", "en", None, "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens string")


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=token_counts.read_model())


def test_token_counts_match_the_library(docs, pieces):
    rows = token_counts.token_budget(docs, token_counts.read_model(), limit=5).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "one two" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(pieces.encode(text)))
        assert r.over_limit == (r.n_tokens > 5)
        if len(text) < 100:
            assert r.fitting_chars == max(i for i in range(len(text) + 1) if len(pieces.encode(text[:i])) <= 5)


def test_every_prefix_is_counted(docs, pieces):
    short = docs.where("coalesce(length(text), 0) < 100")
    counted = token_counts.prefix_counts(short, token_counts.read_model())
    for r in counted.withColumn("fits", token_counts.fitting_chars(counted["counts"], 3)).collect():
        text = "one two" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.counts == [len(pieces.encode(text[:i])) for i in range(len(text) + 1)]
        assert r.fits == max(i for i, n in enumerate(r.counts) if n <= 3)


def divergence_by_hand(rows, min_documents, top):
    lower = {c: c + 32 for c in range(65, 91)}
    held, groups, counts = defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = Counter()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        everyone = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in own.items():
            parts = {"pair": [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != s],
                     "term": [(t, (p[t] - everyone[t]) ** 2 // everyone[t]) for t in kept
                              if counts[lang, s][t] and p[t] > everyone[t]]}
            for part, found in parts.items():
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out.update((lang, s, part, *x, i) for i, x in enumerate(ranked[:None if part == "pair" else top], 1))
    return out


@pytest.mark.parametrize("min_documents, top", [(1, 200), (2, 3), (99, 5)])
def test_divergence_matches_brute_force(docs, min_documents, top):
    got = source_divergence.source_divergence(docs, min_documents, top)
    want = divergence_by_hand([(r.text, r.lang, r.source) for r in docs.collect()], min_documents, top)
    assert Counter(map(tuple, got.collect())) == want
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_radix_order_is_stable():
    rng = np.random.default_rng(3)
    words = [rng.integers(0, 3, 500).astype("uint64") << np.uint64(61), rng.integers(0, 2**63, 500).astype("uint64") % 5]
    assert source_divergence.radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()


def test_merged_runs_count_every_pair():
    rng = np.random.default_rng(4)
    runs = [np.unique(rng.integers(0, 400_000, n)) for n in (200_000, 1, 90_000, 130_000)]
    merged = list(alignment.merge_runs([(r, np.full(len(r), i + 1)) for i, r in enumerate(runs)]))
    want = sum((Counter(dict.fromkeys(r.tolist(), i + 1)) for i, r in enumerate(runs)), Counter())
    pairs = np.concatenate([p for p, _ in merged])
    assert dict(zip(pairs.tolist(), np.concatenate([n for _, n in merged]).tolist())) == want
    assert len(merged) > 1 and (np.diff(pairs) > 0).all()


def aligned_by_hand(a, b):
    """Links and groups of two encodings, each a list of id and end."""
    links, groups, held, i, j = [], [], ([], []), 0, 0
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        a_ends, b_ends = a[i][1] <= b[j][1], b[j][1] <= a[i][1]
        held[0].extend([str(a[i][0])] * a_ends)
        held[1].extend([str(b[j][0])] * b_ends)
        if a_ends and b_ends:
            groups.append("|".join(map(",".join, held)))
            held = [], []
        i, j = i + a_ends, j + b_ends
    return links, groups


def test_alignment_matches_brute_force(docs, pieces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], alignment.FIRST_FILE)
    first = Tokenizer.from_file(path)
    first.encode_special_tokens = True
    back = {c: b for b, c in enumerate(byte_bpe.byte_characters())}
    found = []
    for r in docs.collect():
        a = first.encode(f" {r.text}" if r.text else "", add_special_tokens=False)
        b = pieces.encode(r.text or "")
        a_bytes = [bytes(back[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(pieces.id_to_piece, b))]
        a, b = (list(zip(ids, np.cumsum([len(t) for t in tokens]).tolist())) if b"".join(a_bytes) == b"".join(b_bytes)
                else [] for ids, tokens in ((a.ids, a_bytes), (b, b_bytes)))
        found.append((r.doc_id, len(a), len(b), *aligned_by_hand(a, b)))
    count = Counter(pair for *_, links, _ in found for pair in set(links))
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    want = Counter((doc_id, n_a, n_b, len(groups), len(links), sum(count[x] == most[x[0]] for x in links),
                    sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for doc_id, n_a, n_b, links, groups in found)
    ranks = byte_bpe.ranks_of_tokenizer(path)
    got = alignment.alignment_scores(docs, ranks, token_counts.read_model())
    assert Counter(map(tuple, got.collect())) == want
    assert sum(n_a == 0 for _, n_a, *_ in found) == 3  # missing, empty, and one with the mark that stands for a blank
    shown = alignment.token_groups(docs, ranks, token_counts.read_model())
    assert Counter(r.groups for r in shown.collect()) == Counter(";".join(groups) for *_, groups in found)
    assert alignment.alignment_scores(docs.limit(0), ranks, token_counts.read_model()).count() == 0
