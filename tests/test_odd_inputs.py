"""Jobs on small tables made up for these tests, with values the usual tables lack."""

from tessera.operators.stats import value_counts_by
from tessera.plans import cases, reviews

REPORT = ("report_date string, country_region string, province string, confirmed long, recovered long, deaths long, "
          "loaded_at timestamp_ntz")


def reports(spark, root, n=6):
    rows = spark.range(n).selectExpr(
        "concat('3/', id + 1, '/2020') report_date", "' Kenya;Africa ' country_region", "cast(null as string) province",
        "id confirmed", "id recovered", "id deaths", "timestamp_ntz'2020-04-01 00:00:00' loaded_at")
    rows.repartition(3).write.parquet(f"{root}/case_reports.parquet")
    return rows


def test_stream_reads_a_folder_of_files(spark, tmp_path):
    reports(spark, tmp_path)
    final = cases.case_reports_stream_upsert(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted(r.confirmed for r in final.collect()) == list(range(6))


def test_csv_export_keeps_outer_spaces(spark, tmp_path):
    reports(spark, tmp_path)
    back = cases.case_reports_csv_export(spark, str(tmp_path), str(tmp_path / "csv"))
    assert {r.country_region for r in back.collect()} == {" Kenya;Africa "}


def test_counts_cover_levels_seen_only_beside_nulls(spark):
    rows = spark.createDataFrame([(1.0, "F"), (2.0, None), (None, "M")], "mark double, sex string")
    assert {tuple(r) for r in value_counts_by(rows, "mark", "sex").collect()} == {
        (1.0, "F", 1), (1.0, "M", 0), (2.0, "F", 0), (2.0, "M", 0)}


def test_texts_without_terms_are_scored(spark):
    terms = spark.createDataFrame([(1, "good")], "review_id long, term string")
    priors = spark.createDataFrame([("pos", -0.5, 0.0), ("neg", -1.0, 0.0)], "label string, log_prior double, log_absent_total double")
    model = spark.createDataFrame([("good", "pos", 1.0), ("good", "neg", -1.0)], "term string, label string, log_odds double")
    texts = spark.createDataFrame([(1,), (2,)], "review_id long")
    scores = {(r.review_id, r.label): r.score for r in reviews.score_presence(terms, priors, model, texts=texts).collect()}
    assert scores == {(1, "pos"): 0.5, (1, "neg"): -2.0, (2, "pos"): -0.5, (2, "neg"): -1.0}
