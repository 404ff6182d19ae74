"""Every operator and stage on odd rows: nulls in any column, repeated rows, ties and clashing column names.

All texts and identifiers are made up for these tests.
"""

import os

import pytest

import corpus_pipeline
from tessera.llm import licenses, mixing, near_documents, packing, private_data, quality, repeats

# Besides the columns of documents, names that the operators use for their own results.
CLASHING = ("row", "spans", "score", "kept", "label", "size", "copies", "lot", "evidence", "component_id", "found", "n")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
PROSE = " ".join(f"word{i * i % 97}" for i in range(300))
ROWS = [
    (1, PROSE, "en", "a", 5), (1, PROSE, "en", "a", 5), (2, PROSE, None, None, None), (3, None, "en", "a", 0), (4, "", "en", "b", 0),
    (None, "write to ann.x@mail.example.org soon", "en", "b", 1), (None, None, None, None, None), (5, "one", "en", "b", 3),
    (6, "é" * 200_000, "fr", "a", 200_000), (7, "4111 1111 1111 1111", "en", None, 19), (8, " \n\t ", "en", "a", 4),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(*r, *CLASHING) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (5, 0, None), (7, None, 1), (None, 0, 0), (4, None, None)],
                                 "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("run", [licenses.scan_licenses, repeats.without_repeats, mixing.mix_sources, private_data.find_private_data])
def test_every_row_has_a_result(odd_docs, run):
    key = lambda i: (i is None, i or 0)
    assert sorted((r.doc_id for r in run(odd_docs).collect()), key=key) == sorted((r[0] for r in ROWS), key=key)


def test_quality_judges_every_row(odd_docs, labels):
    kept = quality.judge_documents(odd_docs.select("doc_id", "text", "source", "lang"), quality.clean_labels(labels))
    assert kept.where("score between 0 and 1").count() == len(ROWS)


def test_near_duplicates_leave_out_rows_without_id(odd_docs):
    found = sorted((r.doc_id, r.component_id) for r in near_documents.near_duplicates(odd_docs).collect())
    assert found == [(1, 1), (1, 1), (2, 1), *((i, i) for i in range(3, 9))]


def test_packing_places_every_row(odd_docs):
    pieces = packing.pack_documents(odd_docs, os.environ["TOKENIZER_DIR"], keep_ids=False)
    assert pieces.where("start = 0").count() == len(ROWS)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_stages_return_the_columns_they_got(spark, odd_docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, run in corpus_pipeline.STAGES[:-1]:
        out = run(spark, odd_docs, str(tmp_path))
        assert out.columns == odd_docs.columns, name
        assert all(r[c] == c for r in out.collect() for c in CLASHING), name
        assert run(spark, odd_docs.limit(0), str(tmp_path)).count() == 0, name


def test_one_of_repeated_and_near_rows_stays(spark, odd_docs):
    kept = [r.doc_id for r in stage("near duplicates")(spark, odd_docs, "").collect()]
    assert sorted(i for i in kept if i is not None) == [1, *range(3, 9)] and kept.count(None) == 2


def test_near_rows_are_told_by_id_and_text(spark):
    """A text that shares its id with a copy stays; of near copies without an id one stays."""
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, PROSE), (2, PROSE + " more"), (2, "a text of its own that nobody copied"), (None, other), (None, other + " end")]
    kept = stage("near duplicates")(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept if r.doc_id} == {rows[0], rows[2]} and len(kept) == 3


def test_rows_without_id_are_masked(spark, odd_docs):
    masked = {r.text for r in stage("private data")(spark, odd_docs, "").collect()}
    assert {"write to <email> soon", "<card>", None, ""} <= masked


def test_rows_without_id_are_mixed(spark):
    docs = spark.createDataFrame([(None, f"some words {i}", "en", "a", 1) for i in range(40)], "doc_id long, text string, lang string, source string, n_chars long")
    assert stage("mix")(spark, docs, "").count() == 60


def test_sequences_can_be_built_from_the_last_stage(spark, odd_docs):
    from tokenizers import Tokenizer

    twice = odd_docs.where("doc_id = 2").union(odd_docs.where("doc_id = 2"))
    pieces = stage("pack")(spark, twice, "").orderBy("sequence_id", "offset").collect()
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(PROSE).ids + [packing.END_ID]
    assert [x for p in pieces for x in p.ids] == ids * 2
