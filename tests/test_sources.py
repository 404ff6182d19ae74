"""Readers on small files written by the test."""

from tessera.sources.files import read_corpus, read_csv_table


def test_csv_with_missing_markers(spark, tmp_path):
    path = tmp_path / "counts.csv"
    # Invented rows for the test: a compound field, a missing count written as NA.
    path.write_text("Date,CountryRegion,Confirmed\n1/22/2020,\"Kenya;Africa\",5\n1/23/2020,Peru;South America,NA\n"
                    "1/24/2020,,7\n", encoding="utf-8")
    df = read_csv_table(spark, str(path), "Date string, CountryRegion string, Confirmed long", missing=("", "NA"))
    rows = [tuple(r) for r in df.orderBy("Date").collect()]
    assert rows == [("1/22/2020", "Kenya;Africa", 5), ("1/23/2020", "Peru;South America", None), ("1/24/2020", None, 7)]
    untyped = read_csv_table(spark, str(path))
    assert untyped.columns == ["Date", "CountryRegion", "Confirmed"] and untyped.where("Confirmed IS NULL").count() == 0


def test_corpus_folders_give_categories(spark, tmp_path):
    for cat, name, text in [("pos", "cv001_1.txt", "good film .\nreally good"), ("neg", "cv002_2.txt", "bad , bad")]:
        (tmp_path / cat).mkdir(exist_ok=True)
        (tmp_path / cat / name).write_text(text, encoding="utf-8")
    got = sorted(tuple(r) for r in read_corpus(spark, str(tmp_path / "*" / "*.txt"), str(tmp_path)).collect())
    assert got == [("neg/cv002_2.txt", "neg", "bad , bad"), ("pos/cv001_1.txt", "pos", "good film .\nreally good")]
