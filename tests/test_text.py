"""Text jobs against plain-Python versions of the same rules on the small books."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from tessera.functions.text import ENGLISH_STOP_WORDS
from tessera.plans import reviews as R
from tessera.plans import text as T
from tests.conftest import data_root

TOKEN = regex.compile(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+")
STOP = set(ENGLISH_STOP_WORDS)


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def book_toks(root):
    books = pq.read_table(f"{root}/books.parquet").to_pylist()
    return {b["book_id"]: TOKEN.findall(b["text"]) for b in books}


def _ranked(counter, k):
    return [(t, n) for t, n in sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]


def test_tokens_and_positions(spark, root, book_toks):
    got = {}
    for r in T.book_tokens(spark, root).collect():
        got.setdefault(r.book_id, {})[r.pos] = r.token
    for b, toks in book_toks.items():
        assert [got[b][i] for i in range(len(toks))] == toks and len(got[b]) == len(toks)


def test_sentences(spark, root, book_toks):
    want = []
    for b, toks in book_toks.items():
        sent, no = [], 0
        for t in toks:
            sent.append(t)
            if not regex.search(r"[\p{L}\p{N}_]", t) and regex.search(r"[.!?]", t):
                want.append((b, no, len(sent), " ".join(sent)))
                sent, no = [], no + 1
        if sent:
            want.append((b, no, len(sent), " ".join(sent)))
    got = sorted(tuple(r) for r in T.book_sentences(spark, root).collect())
    assert got == sorted(want)


def test_frequencies(spark, root, book_toks):
    all_toks = [t for toks in book_toks.values() for t in toks]
    got = [(r.term, r.n) for r in T.word_frequency(spark, root).orderBy("rank").collect()]
    assert got == _ranked(Counter(t.lower() for t in all_toks), 50)
    kept = [t.lower() for t in all_toks if regex.search(r"[\p{L}\p{N}]", t) and t.lower() not in STOP]
    got = [(r.term, r.n) for r in T.content_word_frequency(spark, root).orderBy("rank").collect()]
    assert got == _ranked(Counter(kept), 50)


def test_ngrams(spark, root, book_toks):
    want = {2: Counter(), 3: Counter()}
    for toks in book_toks.values():
        seq = [t.lower() for t in toks if regex.search(r"[\p{L}\p{N}]", t) and t.lower() not in STOP]
        for n in (2, 3):
            want[n].update(" ".join(seq[i:i + n]) for i in range(len(seq) - n + 1))
    got = T.ngram_frequency(spark, root).collect()
    for n in (2, 3):
        assert [(r.gram, r["count"]) for r in sorted(got, key=lambda r: r.rank) if r.n == n] == _ranked(want[n], 20)


def test_concordance(spark, root, book_toks):
    word = T.most_frequent_content_word(spark, root)
    want = []
    for b, toks in book_toks.items():
        for i, t in enumerate(toks):
            if t.lower() == word:
                half = (79 - len(t) - 2) // 2
                left = " ".join(toks[max(0, i - 10):i])[-half:] if half > 0 else ""
                right = " ".join(toks[i + 1:i + 11])[:max(half, 0)]
                want.append((b, i, left.rjust(half) + " " + t + " " + right))
    assert sorted(tuple(r) for r in T.concordance(spark, root).collect()) == sorted(want)


def test_collocations(spark, root, book_toks):
    uni = Counter(t for toks in book_toks.values() for t in toks)
    pairs = Counter((a, b) for toks in book_toks.values() for a, b in zip(toks, toks[1:]))
    n_total = sum(uni.values())

    def ok(w):
        return len(w) >= 3 and w.lower() not in STOP

    def xl(o, e):
        return o * math.log(o / e) if o > 0 else 0.0

    scored = []
    for (a, b), o11 in pairs.items():
        if o11 < 2 or not ok(a) or not ok(b):
            continue
        o12, o21 = uni[a] - o11, uni[b] - o11
        o22 = n_total - o11 - o12 - o21
        r1, r2, c1, c2 = uni[a], n_total - uni[a], uni[b], n_total - uni[b]
        g2 = 2 * (xl(o11, r1 * c1 / n_total) + xl(o12, r1 * c2 / n_total) + xl(o21, r2 * c1 / n_total)
                  + xl(o22, r2 * c2 / n_total))
        scored.append((-g2, a, b, o11))
    want = [(a, b, n) for _, a, b, n in sorted(scored)[:20]]
    got = T.collocations(spark, root).orderBy("rank").collect()
    assert [(r.w1, r.w2, r.n) for r in got] == want


def test_contexts_and_similar_words(spark, root, book_toks):
    words = [r.term for r in T.content_word_frequency(spark, root, 2).collect()]
    ctx = {}
    for toks in book_toks.values():
        low = [t.lower() for t in toks]
        for i in range(1, len(low) - 1):
            ctx.setdefault((low[i - 1], low[i + 1]), Counter())[low[i]] += 1
    keep = [(sum(c[w] for w in words), l, r) for (l, r), c in ctx.items() if all(c[w] > 0 for w in words)]
    want = [(l, r, n) for n, l, r in sorted(keep, key=lambda x: (-x[0], x[1], x[2]))[:20]]
    got = T.common_contexts(spark, root, words).orderBy("rank").collect()
    assert [(r.left, r.right, r.n) for r in got] == want

    seed = T.most_frequent_content_word(spark, root)
    seen = {}
    for toks in book_toks.values():
        seq = [t.lower() for t in toks if regex.fullmatch(r"\p{L}+", t)]
        for i in range(1, len(seq) - 1):
            seen.setdefault(seq[i], set()).add((seq[i - 1], seq[i + 1]))
    shared = Counter({w: len(c & seen.get(seed, set())) for w, c in seen.items() if w != seed})
    want = [(w, n) for w, n in _ranked(+shared, 20)]
    got = T.similar_words(spark, root, seed).orderBy("rank").collect()
    assert [(r.word, r.shared) for r in got] == want


def test_vocabularies(spark, root, book_toks):
    revs = pq.read_table(f"{root}/reviews.parquet").to_pylist()
    rw = {t.lower() for r in revs for t in TOKEN.findall(r["text"]) if regex.search(r"\p{L}", t)}
    bw = {t.lower() for toks in book_toks.values() for t in toks if regex.search(r"\p{L}", t)}
    got = {r.word: (r.in_reviews, r.in_books) for r in R.vocabulary_union_intersection(spark, root).collect()}
    assert got == {w: (w in rw, w in bw) for w in rw | bw}
    absent = sorted((b, i, t.lower()) for b, toks in book_toks.items() for i, t in enumerate(toks)
                    if regex.search(r"\p{L}", t) and t.lower() not in rw)
    assert sorted(tuple(r) for r in R.book_words_absent_from_reviews(spark, root).collect()) == absent


def test_neighbours_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(T, "NEIGHBOUR_BLOCK", 3)
    rows = [(b, i, f"{b}{i}") for b, n in (("x", 8), ("y", 1), ("z", 3)) for i in range(n)]
    found = {(r.w0, r.w1, r.w2) for r in T._follow(spark.createDataFrame(rows, "book_id string, idx long, term string"), 2).collect()}
    terms = {t for _, _, t in rows}
    want = {(t, *[n if n in terms else None for n in (f"{b}{i + 1}", f"{b}{i + 2}")]) for b, i, t in rows}
    assert found == want


def test_counting_words_needs_no_join(spark):
    for job in (T.word_frequency, T.content_word_frequency, T.long_and_suffix_words):
        plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Window" not in plan.split("Aggregate")[-1]
