"""Labelled reviews: word-presence features, a Bernoulli naive Bayes sentiment
classifier, its most informative features, sentence labelling of the books, and
vocabulary comparisons between reviews and books.

The classifier never builds a documents x vocabulary matrix. With
p = p(t|c), a review's score for label c is

    ln prior(c) + sum over the vocabulary of ln(1 - p) + sum over present terms of ln(p / (1 - p))

where the middle sum is one constant per label, so scoring is a join of each
review's distinct terms with the per-term weights and a sum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import key_uniform_sql, split_label
from tessera.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, has_letter, occurrences, tokens
from tessera.operators.combine import join_group_table, join_stored_table
from tessera.operators.order import top_k_per_group
from tessera.plans.text import book_tokens, books
from tessera.session import checkpoint_root, output_path
from tessera.sources.tables import read_table

SMOOTHING = 0.5
TEST_FRACTION = 0.25
SPLIT_SEED = 42
TIE_LABEL = "neg"


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def review_terms(df: DataFrame) -> DataFrame:
    """(review_id, term): the distinct lower-cased tokens of each review."""
    return df.select("review_id", F.explode(F.array_distinct(F.transform(tokens(F.col("text")), F.lower)))
                     .alias("term"))


def stored_terms(df: DataFrame) -> DataFrame:
    """The same terms, written once for jobs that read them several times."""
    checkpoint_root(df.sparkSession)
    return review_terms(df).checkpoint()


def review_presence_features(spark: SparkSession, root: str) -> DataFrame:
    return review_terms(reviews(spark, root))


def review_corpus_index(spark: SparkSession, root: str) -> DataFrame:
    df = reviews(spark, root).withColumn("folder", F.substring_index("fileid", "/", 1))
    return df.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.size(tokens(F.col("text")))).cast("long").alias("n_tokens"),
        F.count_if(F.col("category") != F.col("folder")).alias("n_mismatch"))


# ---------------------------------------------------------------- the model

def fit_presence_model(labelled: DataFrame, terms: DataFrame, vocabulary: DataFrame,
                       smoothing: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Fit per-label term probabilities.

    ``labelled`` is (review_id, category) for the training reviews, ``terms`` the
    (review_id, term) presence rows of those reviews and ``vocabulary`` the
    distinct terms to score. Returns (priors, model): priors has one row per label
    (label, n_docs, log_prior, log_absent_total); model has (term, label, p,
    log_odds) for every vocabulary term and label.
    """
    spark = labelled.sparkSession
    per_label = labelled.groupBy(F.col("category").alias("label")).agg(F.count(F.lit(1)).alias("n_docs")).collect()
    total = sum(r["n_docs"] for r in per_label)
    docs = F.create_map(*[x for r in per_label for x in (F.lit(r["label"]), F.lit(r["n_docs"]))])
    counts = terms.join(labelled, "review_id").groupBy("term", F.col("category").alias("label")).agg(
        F.count(F.lit(1)).alias("n_with"))
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(r["label"]) for r in per_label])).alias("label"))
    model = grid.join(counts, ["term", "label"], "left").select(
        "term", "label",
        ((F.coalesce(F.col("n_with"), F.lit(0)) + F.lit(smoothing)) /
         (F.element_at(docs, F.col("label")) + F.lit(2 * smoothing))).alias("p"))
    model = model.withColumn("log_odds", F.log("p") - F.log1p(-F.col("p")))
    absent = {r["label"]: r["s"] for r in model.groupBy("label").agg(F.sum(F.log1p(-F.col("p"))).alias("s")).collect()}
    priors = spark.createDataFrame(
        [(r["label"], r["n_docs"], math.log(r["n_docs"] / total), float(absent.get(r["label"]) or 0.0))
         for r in per_label],
        "label string, n_docs long, log_prior double, log_absent_total double")
    return priors, model


def _pick_label(scores: DataFrame, key: Sequence[str], score: str = "score") -> DataFrame:
    """The label with the highest score per key; ties go to the tie label, then the
    smallest label."""
    w = Window.partitionBy(*key).orderBy(F.col(score).desc(), (F.col("label") == F.lit(TIE_LABEL)).desc(),
                                         F.col("label").asc())
    return scores.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def score_presence(terms: DataFrame, priors: DataFrame, model: DataFrame, key: str = "review_id",
                   texts: DataFrame | None = None) -> DataFrame:
    """Bernoulli score per (key, label) from present terms; ``model`` is the stored
    per-term table. Texts without terms are scored too if ``texts`` lists all keys."""
    weights = join_stored_table(terms, model.select("term", "label", "log_odds"), ["term"])
    sums = weights.groupBy(key, "label").agg(F.sum("log_odds").alias("present"))
    base = {r["label"]: r["log_prior"] + r["log_absent_total"] for r in priors.collect()}
    keys = (terms if texts is None else texts).select(key).distinct()
    grid = keys.select(key, F.explode(F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(float(b)).alias("base")) for lab, b in sorted(base.items())
    ])).alias("g")).select(key, "g.label", "g.base")
    full = grid.join(sums, [key, "label"], "left")
    return full.select(key, "label", (F.col("base") + F.coalesce(F.col("present"), F.lit(0.0))).alias("score"))


def train_sentiment(spark: SparkSession, root: str, model_dir: str | None = None):
    """Split reviews, fit on the training part, store the model, predict all."""
    df = reviews(spark, root).withColumn("split", split_label("review_id", SPLIT_SEED, TEST_FRACTION))
    terms = stored_terms(df)
    vocabulary = terms.select("term").distinct()
    train = df.where(F.col("split") == "train").select("review_id", "category")
    priors, model = fit_presence_model(train, terms.join(train.select("review_id"), "review_id"), vocabulary)
    model_dir = model_dir or output_path(spark, "review_sentiment_model", root)
    model.write.mode("overwrite").parquet(f"{model_dir}/terms")
    priors.write.mode("overwrite").parquet(f"{model_dir}/priors")
    priors, model = spark.read.parquet(f"{model_dir}/priors"), spark.read.parquet(f"{model_dir}/terms")
    best = _pick_label(score_presence(terms, priors, model, texts=df), ["review_id"])
    predicted = df.select("review_id", "split", "category").join(
        best.select("review_id", F.col("label").alias("predicted")), "review_id", "left")
    return predicted


def review_sentiment_training(spark: SparkSession, root: str) -> DataFrame:
    return train_sentiment(spark, root).select("review_id", "split", "category", "predicted")


def _model_on_all(spark: SparkSession, root: str, model_dir: str | None = None):
    """The classifier counted over every review, stored and read back."""
    df = reviews(spark, root)
    terms = stored_terms(df)
    priors, model = fit_presence_model(df.select("review_id", "category"), terms, terms.select("term").distinct())
    model_dir = model_dir or output_path(spark, "review_sentiment_model_all", root)
    model.write.mode("overwrite").parquet(f"{model_dir}/terms")
    priors.write.mode("overwrite").parquet(f"{model_dir}/priors")
    return spark.read.parquet(f"{model_dir}/priors"), spark.read.parquet(f"{model_dir}/terms")


def review_informative_features(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The k (term, present) features whose probability differs most between labels."""
    _, model = _model_on_all(spark, root)
    both = model.select("term", "label", F.explode(F.array(
        F.struct(F.lit(True).alias("present"), F.col("p").alias("q")),
        F.struct(F.lit(False).alias("present"), (F.lit(1.0) - F.col("p")).alias("q")))).alias("v"))
    both = both.select("term", "label", "v.present", "v.q")
    per = both.groupBy("term", "present").agg(
        (F.max("q") / F.min("q")).alias("ratio"), F.max_by("label", "q").alias("leaning"))
    order = [F.col("ratio").desc(), F.col("term").asc(), F.col("present").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "present", "ratio", "leaning")


def sentence_sentiment(spark: SparkSession, root: str,
                       stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Label each '.'-separated piece of the books from the words present only:
    ln prior + sum of ln p(word | label) over distinct known words."""
    priors, model = _model_on_all(spark, root)
    pieces = books(spark, root).select(
        "book_id", F.posexplode(F.filter(F.split(F.lower("text"), r"\."), lambda s: s != "")).alias(
            "sentence_no", "piece"))
    pieces = pieces.withColumn("sentence_no", F.col("sentence_no").cast("long"))
    words = pieces.select("book_id", "sentence_no", F.explode(F.array_distinct(F.filter(
        F.split("piece", " "), lambda w: (w != "") & ~w.isin(list(stop_words))))).alias("term"))
    known = join_stored_table(words, model.select("term", "label", F.log("p").alias("lp")), ["term"])
    sums = known.groupBy("book_id", "sentence_no", "label").agg(F.sum("lp").alias("s"),
                                                               F.count(F.lit(1)).alias("n_known"))
    prior = {r["label"]: r["log_prior"] for r in priors.collect()}
    grid = pieces.select("book_id", "sentence_no", F.explode(F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(float(lp)).alias("log_prior")) for lab, lp in sorted(prior.items())
    ])).alias("g")).select("book_id", "sentence_no", "g.label", "g.log_prior")
    full = grid.join(sums, ["book_id", "sentence_no", "label"], "left")
    scored = full.select("book_id", "sentence_no", "label", F.coalesce("n_known", F.lit(0)).alias("n_known"),
                         (F.col("log_prior") + F.coalesce(F.col("s"), F.lit(0.0))).alias("score"))
    best = _pick_label(scored, ["book_id", "sentence_no"])
    return best.select("book_id", "sentence_no", F.col("n_known").cast("int"), "label")


# ---------------------------------------------------------------- vocabularies

def _words(df: DataFrame) -> DataFrame:
    """Every lower-cased word of the texts, a row each."""
    return occurrences(df).where(has_letter(F.col("token"))).select(F.lower("token").alias("word"))


def vocabulary_union_intersection(spark: SparkSession, root: str) -> DataFrame:
    r = _words(reviews(spark, root)).withColumn("src", F.lit("r"))
    b = _words(books(spark, root)).withColumn("src", F.lit("b"))
    both = r.unionByName(b).groupBy("word").agg(F.bool_or(F.col("src") == "r").alias("in_reviews"),
                                                F.bool_or(F.col("src") == "b").alias("in_books"))
    return both


def review_book_word_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each word in the reviews and in the books, side by side, and how strongly its use differs.

    Both sides are counted first and then aligned, with words of only one side kept. The counts are stored, so
    that the texts behind them are taken apart once."""
    checkpoint_root(spark)
    own = _words(reviews(spark, root)).groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"))
    other = _words(books(spark, root)).groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    counts = own.join(other, "word", "full").na.fill(0).checkpoint()
    total = counts.agg(F.sum("n_reviews").alias("r"), F.sum("n_books").alias("b")).first()
    r, b = F.lit(float(total["r"] or 0)), F.lit(float(total["b"] or 0))
    both = F.col("n_reviews") + F.col("n_books")

    def surprise(n: str, size: Column) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) * (r + b) / (size * both))).otherwise(0.0)

    def per_million(n: str, size: Column) -> Column:
        return F.when(size > 0, 1_000_000 * F.col(n) / size).otherwise(0.0)

    return counts.select("word", "n_reviews", "n_books", per_million("n_reviews", r).alias("reviews_per_million"),
                         per_million("n_books", b).alias("books_per_million"),
                         F.round(2 * (surprise("n_reviews", r) + surprise("n_books", b)), 4).alias("g2"))


def book_words_absent_from_reviews(spark: SparkSession, root: str) -> DataFrame:
    seen = _words(reviews(spark, root)).distinct()
    occ = book_tokens(spark, root).where(has_letter(F.col("token"))).select(
        "book_id", "pos", F.lower("token").alias("word"))
    return occ.join(seen, "word", "left_anti").select("book_id", "pos", "word")


def shuffled_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 3) -> DataFrame:
    """min(n, rows) distinct reviews in a seeded random order: the n smallest
    seeded key hashes, taken as a per-task top-n and merged."""
    from tessera.functions.keys import key_uniform

    df = reviews(spark, root).select("review_id", "category").withColumn("u", key_uniform("review_id", seed))
    order = [F.col("u"), F.col("review_id")]
    picked = df.orderBy(*order).limit(n)
    return picked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         "review_id", "category")


def review_sentiment_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the sentiment classifier on its training and held-out reviews."""
    return review_sentiment_accuracy_of(review_sentiment_training(spark, root))


def review_sentiment_accuracy_of(predictions: DataFrame) -> DataFrame:
    """Accuracy per split from prediction rows (review_id, split, category, predicted)."""
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"))


def review_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that characterise each review best: frequent in it, and found in few others.

    Texts are taken apart once; the counts per review are stored and joined with the reviews per word."""
    checkpoint_root(spark)
    table = reviews(spark, root)
    words = table.select("review_id", F.explode(tokens(F.col("text"))).alias("token")).where(has_letter(F.col("token")))
    counts = words.groupBy("review_id", F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"))
    score = F.round(F.col("n") * F.log(F.lit(float(table.count())) / F.col("n_reviews")), 6)
    scored = join_group_table(counts, spread, ["word"]).withColumn("score", score).where("score > 0")
    return top_k_per_group(scored, ["review_id"], [F.col("score").desc(), "word"], k).select(
        "review_id", "rank", "word", "n", "n_reviews", "score")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REVIEW_TOKENS = f"(SELECT review_id, fileid, category, regexp_extract_all(text, '{TOKEN_PATTERN}') AS toks FROM reviews)"
_BOOK_TOKENS = f"(SELECT book_id, regexp_extract_all(text, '{TOKEN_PATTERN}') AS toks FROM books)"

REVIEW_PRESENCE_FEATURES_SQL = f"SELECT DISTINCT review_id, lower(unnest(toks)) AS term FROM {_REVIEW_TOKENS}"

REVIEW_CORPUS_INDEX_SQL = f"""SELECT split_part(fileid, '/', 1) AS folder, count(*) AS n_files,
 CAST(sum(len(toks)) AS BIGINT) AS n_tokens, count(*) FILTER (WHERE category <> split_part(fileid, '/', 1)) AS n_mismatch
FROM {_REVIEW_TOKENS} GROUP BY 1"""

REVIEW_BOOK_WORD_CONTRAST_SQL = f"""WITH r AS (SELECT lower(t) AS word, count(*) AS n FROM (SELECT unnest(toks) AS t FROM {_REVIEW_TOKENS})
  WHERE regexp_matches(t, '\\p{{L}}') GROUP BY 1),
b AS (SELECT lower(t) AS word, count(*) AS n FROM (SELECT unnest(toks) AS t FROM {_BOOK_TOKENS}) WHERE regexp_matches(t, '\\p{{L}}') GROUP BY 1),
w AS (SELECT coalesce(r.word, b.word) AS word, coalesce(r.n, 0) AS x, coalesce(b.n, 0) AS y, sum(x) OVER () AS xs, sum(y) OVER () AS ys
  FROM r FULL JOIN b ON r.word = b.word)
SELECT word, x AS n_reviews, y AS n_books, 1000000 * x / xs AS reviews_per_million, 1000000 * y / ys AS books_per_million,
 round(2 * (CASE WHEN x > 0 THEN x * ln(x / (xs * (x + y) / (xs + ys))) ELSE 0 END
          + CASE WHEN y > 0 THEN y * ln(y / (ys * (x + y) / (xs + ys))) ELSE 0 END), 4) AS g2 FROM w"""

VOCABULARY_UNION_INTERSECTION_SQL = f"""WITH r AS (SELECT DISTINCT lower(t) AS word FROM (SELECT unnest(toks) AS t FROM {_REVIEW_TOKENS})
  WHERE regexp_matches(t, '\\p{{L}}')),
b AS (SELECT DISTINCT lower(t) AS word FROM (SELECT unnest(toks) AS t FROM {_BOOK_TOKENS}) WHERE regexp_matches(t, '\\p{{L}}'))
SELECT coalesce(r.word, b.word) AS word, r.word IS NOT NULL AS in_reviews, b.word IS NOT NULL AS in_books
FROM r FULL OUTER JOIN b ON r.word = b.word"""

BOOK_WORDS_ABSENT_FROM_REVIEWS_SQL = f"""WITH r AS (SELECT DISTINCT lower(t) AS word FROM (SELECT unnest(toks) AS t FROM {_REVIEW_TOKENS})),
o AS (SELECT book_id, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS pos, unnest(toks) AS token FROM {_BOOK_TOKENS})
SELECT book_id, pos, lower(token) AS word FROM o
WHERE regexp_matches(token, '\\p{{L}}') AND lower(token) NOT IN (SELECT word FROM r)"""

SHUFFLED_SAMPLE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY u, review_id) AS INTEGER) AS position, review_id, category
FROM (SELECT review_id, category, {key_uniform_sql('review_id', 3)} AS u
      FROM reviews ORDER BY u, review_id LIMIT 1000)"""

_STOP_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


def _nb_model_sql(where_train: str) -> str:
    """CTEs r, rt, labels, tot, model: the presence model fitted on rows matching ``where_train``."""
    return f"""r AS (SELECT review_id, category,
   CASE WHEN {key_uniform_sql('review_id', SPLIT_SEED)} < {TEST_FRACTION} THEN 'test' ELSE 'train' END AS split,
   list_distinct(list_transform(regexp_extract_all(text, '{TOKEN_PATTERN}'), lambda t: lower(t))) AS terms FROM reviews),
rt AS (SELECT review_id, split, category, unnest(terms) AS term FROM r),
labels AS (SELECT category AS label, count(*) AS n_docs FROM r WHERE {where_train} GROUP BY category),
tot AS (SELECT sum(n_docs) AS n FROM labels),
cnt AS (SELECT term, category AS label, count(*) AS n_with FROM rt WHERE {where_train} GROUP BY 1, 2),
model AS (SELECT v.term, l.label, (coalesce(c.n_with, 0) + 0.5) / (l.n_docs + 1.0) AS p
  FROM (SELECT DISTINCT term FROM rt) v CROSS JOIN labels l LEFT JOIN cnt c ON c.term = v.term AND c.label = l.label)"""


REVIEW_SENTIMENT_TRAINING_SQL = f"""WITH {_nb_model_sql("split = 'train'")},
base AS (SELECT l.label, ln(l.n_docs / tot.n) + sum(ln(1 - m.p)) AS base
  FROM labels l CROSS JOIN tot JOIN model m ON m.label = l.label GROUP BY l.label, l.n_docs, tot.n),
pres AS (SELECT rt.review_id, m.label, sum(ln(m.p) - ln(1 - m.p)) AS s FROM rt JOIN model m ON m.term = rt.term GROUP BY 1, 2),
scores AS (SELECT r.review_id, b.label, b.base + coalesce(p.s, 0) AS score FROM r CROSS JOIN base b
  LEFT JOIN pres p ON p.review_id = r.review_id AND p.label = b.label),
best AS (SELECT review_id, label FROM (SELECT *, row_number() OVER (PARTITION BY review_id
  ORDER BY score DESC, (label = 'neg') DESC, label) AS rn FROM scores) WHERE rn = 1)
SELECT r.review_id, r.split, r.category, best.label AS predicted FROM r JOIN best USING (review_id)"""

REVIEW_INFORMATIVE_FEATURES_SQL = f"""WITH {_nb_model_sql("true")},
f AS (SELECT term, label, true AS present, p AS q FROM model UNION ALL SELECT term, label, false, 1 - p FROM model),
g AS (SELECT term, present, max(q) / min(q) AS ratio, arg_max(label, q) AS leaning FROM f GROUP BY term, present)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, term, present) AS INTEGER) AS rank, term, present, ratio, leaning
FROM (SELECT * FROM g ORDER BY ratio DESC, term, present LIMIT 30)"""

SENTENCE_SENTIMENT_SQL = f"""WITH {_nb_model_sql("true")},
pieces AS (SELECT book_id, generate_subscripts(ps, 1) - 1 AS sentence_no, unnest(ps) AS piece
  FROM (SELECT book_id, list_filter(string_split(lower(text), '.'), lambda s: s <> '') AS ps FROM books)),
words AS (SELECT DISTINCT book_id, sentence_no, w FROM (SELECT book_id, sentence_no, unnest(string_split(piece, ' ')) AS w
  FROM pieces) WHERE w <> '' AND w NOT IN ({_STOP_SQL})),
known AS (SELECT w.book_id, w.sentence_no, m.label, sum(ln(m.p)) AS s, count(*) AS n_known
  FROM words w JOIN model m ON m.term = w.w GROUP BY 1, 2, 3),
scores AS (SELECT p.book_id, p.sentence_no, l.label, coalesce(k.n_known, 0) AS n_known,
  ln(l.n_docs / tot.n) + coalesce(k.s, 0) AS score
  FROM pieces p CROSS JOIN labels l CROSS JOIN tot
  LEFT JOIN known k ON k.book_id = p.book_id AND k.sentence_no = p.sentence_no AND k.label = l.label)
SELECT book_id, CAST(sentence_no AS BIGINT) AS sentence_no, CAST(n_known AS INTEGER) AS n_known, label FROM (
 SELECT *, row_number() OVER (PARTITION BY book_id, sentence_no ORDER BY score DESC, (label = 'neg') DESC, label) AS rn
 FROM scores) WHERE rn = 1"""

REVIEW_SENTIMENT_ACCURACY_SQL = f"""SELECT split, count(*) AS n, avg((predicted = category)::DOUBLE) AS accuracy
FROM ({REVIEW_SENTIMENT_TRAINING_SQL}) GROUP BY split"""

REVIEW_KEYWORDS_SQL = f"""WITH t AS (SELECT review_id, unnest(toks) AS t FROM {_REVIEW_TOKENS}),
c AS (SELECT review_id, lower(t) AS word, count(*) AS n FROM t WHERE regexp_matches(t, '\\p{{L}}') GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_reviews, round(n * ln((SELECT count(*) FROM reviews) / n_reviews), 6) AS score FROM c)
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY score DESC, word))::INT AS rank, word, n, n_reviews, score
FROM s WHERE score > 0 QUALIFY rank <= 10"""
