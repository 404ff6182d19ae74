"""Document operators against brute force, on small texts made up for these tests."""

import collections
import functools
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from tessera.llm import licenses, mixing, near_documents, packing, private_data, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, score double"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def invented():
    """Made-up prose with copies, odd rows, invented personal data and license phrases."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(80)]
    prose = [" ".join(draw.choices(vocabulary, k=n)) for n in (3, 5, 40, 90, 160, 160, 400)]
    near = prose[5].split()
    near[3] = "changed"
    odd = [None, "", " \n ", "one", "a" * 900, "Under the MIT License, under the mit license.", "CC-BY-NC cc by nc İK",
           "ann.x@mail.example.org and 10.0.0.1, 999.1.1.1 or 4111 1111 1111 1111; call +1 (555) 010-9999 now",
           "x_a@b.c_d@e.f 1.2.3.4.5 password=abc123def456 " + "7" * 50]
    return prose + prose[4:] + [" ".join(near), prose[6][:700], "tail " + prose[6][200:]] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1.0) for i, t in enumerate(invented())]
    return spark.createDataFrame(rows, SCHEMA)


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizers = os.environ["TOKENIZER_DIR"]
    for run in (licenses.scan_licenses, repeats.without_repeats, mixing.mix_sources, private_data.find_private_data,
                near_documents.near_duplicates, lambda d: packing.pack_documents(d, tokenizers)):
        assert run(none).count() == 0


def test_license_phrases(docs):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in texts(docs).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        at = [k for p in phrases for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(at))
        assert (found[i].first_word, found[i].last_word) == (min(at, default=None), max(at, default=None))


def test_notice_with_a_missing_word(spark):
    notice = next(t for t, k in licenses.NOTICES.items() if k == "bsd").replace("binary ", "")
    row = licenses.scan_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert row.labels == "bsd" and row.n_base == 0 and 0.6 <= row.score < 1


@pytest.mark.parametrize("lot", [1, 2048])
def test_repeats_are_removed_to_the_byte(docs, monkeypatch, lot):
    monkeypatch.setattr(repeats.shared_ranges, "__defaults__", (lot,))
    raw = {i: (t or "").encode() for i, t in texts(docs).items()}
    seen = collections.Counter(b[p:p + 400] for b in raw.values() for p in range(len(b) - 399))
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 399):
            if seen[b[p:p + 400]] > 1:
                gone[p:p + 400] = True
        assert hashlib.sha256(found[i].remaining).digest() == hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).digest()


def test_near_duplicates(docs):
    sets = {}
    for i, text in texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_fixed_forms_and_masking(docs):
    found = {r.doc_id: [(private_data.KINDS[s["rank"]], r.doc_id) for s in r.fixed] for r in private_data.find_private_data(docs).collect()}
    last = max(found)
    assert [k for k, _ in found[last - 1]] == ["email", "ip", "card", "phone"]
    assert [k for k, _ in found[last]] == ["email", "email", "ip"]
    masked = texts(private_data.mask_private_data(docs))
    assert masked[last - 1].startswith("<email> and <ip>, 999.1.1.1 or <card>; call <phone> now") and masked[0] == texts(docs)[0]


def test_private_data_without_digits(spark):
    """All names, addresses and secrets are made up for this test."""
    rows = [*(f"please write to {n}@mail.example.org today" for n in ("ann", "bob", "eve", "joe")), "please write to root@localhost today",
            "password=correcthorse and more", "the token: abcdefgh then"]
    masked = texts(private_data.mask_private_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [masked[i] for i in (0, 4, 5, 6)] == ["please write to <email> today", "please write to <id> today", "<id> and more", "the token: <id> then"]


def test_patterns_are_learned_until_nothing_is_new(spark):
    """Three steps from the seeds, each known through the one before. All names and numbers are made up."""
    steps = {"login": [f"S{i}-kx{i}77" for i in range(8)] + [f"A{i}-kx{i}77" for i in range(5)],
             "account": [f"A{i}-kx{i}77" for i in range(5)] + [f"B{i}-kx{i}77" for i in range(3)],
             "member": [f"B{i}-kx{i}77" for i in range(3)] + ["C0-kx077", "C1-kx177"], "page": [f"D{i}-kx{i}77" for i in range(9)]}
    rows = [f"password: S{i}-kx{i}77 here" for i in range(8)] + [f"{word} {value} here" for word, values in steps.items() for value in values]
    masked = texts(private_data.mask_private_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    for i, row in enumerate(rows):
        assert masked[i] == (row if row.startswith("page") else re.sub(r"\S+ here", "<id> here", row))


def test_fixed_forms_of_a_long_text(spark):
    """Against plain regular expressions, on thousands of made-up matches in one text."""
    draw = random.Random(5)
    parts = ["é", "word", "a.b@c.de", "x@y.z.", "10.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "7", '"q@r.st",']
    text = " ".join(draw.choices(parts, k=6000))
    luhn = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    expected = sorted((m.start(), private_data.KINDS.index(kind), m.end()) for kind, (form, valid) in rules.items()
                      for m in re.finditer(form, text) if valid(m.group()))
    row = private_data.find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in row.fixed] == expected and len(expected) > 1000


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 50), "en", f"s{i % 3}", 0.0) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    for _, part in mixed.groupby("source"):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 100
    assert mixed["copies"].max() <= 2


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], capacity=64).toPandas().sort_values(["doc_id", "start"])
    for i, text in texts(docs).items():
        own = pieces[pieces["doc_id"] == i]
        ids = [x for part in own["ids"] for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert own["ids_crc32"].iloc[0] == zlib.crc32(np.array(own["ids"].iloc[0], "<u4").tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 64


def test_quality_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, marks = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    labels = quality.clean_labels(marks)
    judged = quality.judge_documents(table, labels.where("xxhash64(doc_id) % 4 <> 0"))
    held = judged.join(labels.where("xxhash64(doc_id) % 4 = 0"), "doc_id").select("clean", "kept").toPandas()
    assert held[held["clean"]]["kept"].mean() > 0.98 and held[~held["clean"]]["kept"].mean() < 0.1


def test_small_sources_come_near_their_token_total():
    """Ten documents of very different sizes, one of them holding most of the words."""
    for seed in range(50):
        rng = np.random.default_rng(seed)
        size = np.append(rng.integers(100, 900, 9), 5000)
        chance = rng.uniform(0.2, 0.8, 10)
        taken = mixing.fly(chance, size, rng, True)
        reachable = [abs(sum(s for i, s in enumerate(size) if k >> i & 1) - chance @ size) for k in range(1024)]
        assert set(taken) <= {0.0, 1.0} and abs(taken @ size - chance @ size) <= max(450, min(reachable))
