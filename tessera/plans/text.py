"""Text analytics over a table of long documents (books): tokens with positions,
sentences, frequencies, n-grams, concordance lines, contexts and collocations.

Tokens are produced line by line, so the regular-expression work of one long
book spreads over many tasks; positions come from distributed running offsets.
Neighbouring tokens are found in blocks of consecutive places that overlap by a few
tokens, never by a window over a whole book.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, has_letter, has_letter_or_digit, occurrences, tokens
from tessera.operators.order import running_offset, top_k_per_group
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

LINE_BLOCK = 1024
NEIGHBOUR_BLOCK = 1 << 16  # consecutive tokens of a book among which neighbours are found


def books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books")


def token_table(docs: DataFrame, id_col: str = "book_id", text_col: str = "text") -> DataFrame:
    """(id, pos, token) for every token of every document, positions from 0."""
    lines = docs.select(F.col(id_col), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
    toks = lines.select(id_col, "line_no", tokens(F.col("line")).alias("toks")).where(F.size("toks") > 0)
    with_off = running_offset(toks, [id_col], "line_no", F.size("toks"), "line_offset", LINE_BLOCK)
    return with_off.select(id_col, F.col("line_offset"), F.posexplode("toks").alias("i", "token")).select(
        id_col, (F.col("line_offset") + F.col("i")).alias("pos"), "token")


def book_tokens(spark: SparkSession, root: str) -> DataFrame:
    return token_table(books(spark, root))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The books' tokens, written once for jobs that use them several times."""
    checkpoint_root(spark)
    return book_tokens(spark, root).checkpoint()


def _enders(toks: DataFrame) -> DataFrame:
    return toks.withColumn("is_end", (~has_letter_or_digit(F.col("token")) & F.col("token").rlike(r"[.!?]")))


def book_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences as tokens joined by spaces. A sentence ends after a punctuation
    token containing '.', '!' or '?'; its number is the count of earlier enders."""
    toks = _enders(stored_tokens(spark, root))
    numbered = running_offset(toks, ["book_id"], "pos", F.col("is_end").cast("long"), "sentence_no", 65536)
    grouped = numbered.groupBy("book_id", "sentence_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("t"))
    return grouped.select("book_id", "sentence_no", F.size("t").alias("n_tokens"),
                          F.array_join(F.transform("t", lambda x: x["token"]), " ").alias("text"))


def _lower_terms(toks: DataFrame) -> DataFrame:
    return toks.withColumn("term", F.lower("token"))


def top_terms(terms: DataFrame, k: int, col: str = "term") -> DataFrame:
    """The k most frequent values of ``col``, ties by value, ranked 1..k."""
    counts = terms.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc())).cast("int")
                      .alias("rank"), F.col(col).alias("term"), "n")


def word_frequency(spark: SparkSession, root: str, k: int = 50, fold: bool = True) -> DataFrame:
    toks = occurrences(books(spark, root))
    terms = toks.select((F.lower("token") if fold else F.col("token")).alias("term"))
    return top_terms(terms, k)


def content_terms(toks: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Lower-cased tokens without stop words and without tokens lacking a letter or digit."""
    t = _lower_terms(toks)
    return t.where(has_letter_or_digit(F.col("term")) & ~F.col("term").isin(list(stop_words)))


def content_word_frequency(spark: SparkSession, root: str, k: int = 50,
                           stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    return top_terms(content_terms(occurrences(books(spark, root)), stop_words), k)


def long_and_suffix_words(spark: SparkSession, root: str, min_len: int = 13, part: str = "ious") -> DataFrame:
    toks = occurrences(books(spark, root)).where(has_letter(F.col("token")))
    is_long = F.length("token") > F.lit(min_len - 1)
    has_part = F.col("token").contains(part)
    picked = toks.where(is_long | has_part).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return picked.select(F.col("token").alias("word"), F.length("token").alias("n_chars"), "n",
                         (F.length("token") > F.lit(min_len - 1)).alias("is_long"),
                         F.col("token").contains(part).alias("has_ious"))


def _reindexed(kept: DataFrame) -> DataFrame:
    """Number the kept tokens of each book 0.. in position order."""
    return running_offset(kept, ["book_id"], "pos", F.lit(1), "idx", 65536)


def _follow(seq: DataFrame, steps: int, value: str = "term") -> DataFrame:
    """Each row of (book_id, idx, value) with the values at idx (w0) to idx+steps, null beyond the end of the book.

    Rows are dealt to blocks of consecutive places; the first few of a block also end the block before it. So one
    shuffle brings neighbours together, and no window spans a whole book."""
    block = F.floor(F.col("idx") / F.lit(NEIGHBOUR_BLOCK))
    before = F.when((F.col("idx") % NEIGHBOUR_BLOCK < steps) & (block > 0), block - 1)
    dealt = seq.select("book_id", "idx", F.col(value).alias("w0"), F.explode(F.array_compact(F.array(block, before))).alias("block"))
    own = Window.partitionBy("book_id", "block").orderBy("idx")
    return dealt.withColumns({f"w{k}": F.lead("w0", k).over(own) for k in range(1, steps + 1)}).where(block == F.col("block")).drop("block")


def ngram_frequency(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent pairs and triples of consecutive content words.

    Each content word meets the next two in its book's filtered sequence; pairs and
    triples are counted in one aggregation and ranked per length with a per-task
    top-k before the shuffle."""
    seq = _reindexed(content_terms(stored_tokens(spark, root)))
    out = _follow(seq, 2).where("w1 is not null")
    grams = out.select(F.explode(F.array(
        F.struct(F.lit(2).alias("n"), F.concat_ws(" ", "w0", "w1").alias("gram")),
        F.struct(F.lit(3).alias("n"), F.when(F.col("w2").isNotNull(), F.concat_ws(" ", "w0", "w1", "w2"))
                 .alias("gram")))).alias("g")).select("g.n", "g.gram").where(F.col("gram").isNotNull())
    counts = grams.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["n"], [F.col("count").desc(), F.col("gram").asc()], k)
    return top.select(F.col("n").cast("int"), F.col("rank").cast("int"), "gram", "count")


def most_frequent_content_word(spark: SparkSession, root: str) -> str | None:
    top = content_word_frequency(spark, root, 1).first()
    return None if top is None else top["term"]


def _window_tokens(toks: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """For each anchor (book_id, pos), the tokens at pos-width..pos+width as
    (book_id, pos, d, token) rows, found by an equi-join on (book_id, position)."""
    offsets = F.array(*[F.lit(d) for d in range(-width, width + 1) if d != 0])
    wanted = anchors.select("book_id", "pos", F.explode(offsets).alias("d")).withColumn("at", F.col("pos") + F.col("d"))
    t = toks.select(F.col("book_id").alias("tb"), F.col("pos").alias("tp"), F.col("token").alias("ntoken"))
    return wanted.join(t, (wanted["book_id"] == t["tb"]) & (wanted["at"] == t["tp"])).select(
        "book_id", "pos", "d", "ntoken")


def concordance(spark: SparkSession, root: str, word: str | None = None, width: int = 79,
                span: int = 10) -> DataFrame:
    """Every occurrence of ``word`` (ignoring case) with a fixed-width context line."""
    word = word or most_frequent_content_word(spark, root)
    toks = stored_tokens(spark, root)
    matches = toks.where(F.lower("token") == F.lit(word.lower() if word else None))
    around = _window_tokens(toks, matches.select("book_id", "pos"), span)
    ctx = around.groupBy("book_id", "pos").agg(
        F.sort_array(F.collect_list(F.struct("d", "ntoken"))).alias("c"))
    m = matches.join(ctx, ["book_id", "pos"], "left")
    words = F.coalesce(F.col("c"), F.array())
    m = m.withColumns({
        "__left": F.array_join(F.transform(F.filter(words, lambda x: x["d"] < 0), lambda x: x["ntoken"]), " "),
        "__right": F.array_join(F.transform(F.filter(words, lambda x: x["d"] > 0), lambda x: x["ntoken"]), " "),
        "__half": F.greatest(F.floor((F.lit(width) - F.length("token") - 2) / 2).cast("int"), F.lit(0)),
    })
    # left context: its last `half` characters, padded on the left to `half`;
    # right context: its first `half` characters.
    line = F.expr(
        "concat(lpad(substring(__left, greatest(length(__left) - __half + 1, 1), __half), __half, ' '), "
        "' ', token, ' ', substring(__right, 1, __half))")
    return m.select("book_id", "pos", line.alias("line"))


def _contexts(seq: DataFrame) -> DataFrame:
    """(book_id, idx of the left neighbour, term, left, right) for every item that has both neighbours."""
    return _follow(seq, 2).where("w2 is not null").select("book_id", "idx", F.col("w1").alias("term"), F.col("w0").alias("left"), F.col("w2").alias("right"))


def common_contexts(spark: SparkSession, root: str, words: Sequence[str] | None = None, k: int = 20) -> DataFrame:
    """The k most frequent (left, right) contexts in which every given word occurs."""
    if words is None:
        words = [r["term"] for r in content_word_frequency(spark, root, 2).collect()]
    words = [w.lower() for w in words]
    toks = _lower_terms(book_tokens(spark, root)).select("book_id", F.col("pos").alias("idx"), "term")
    ctx = _contexts(toks).where(F.col("term").isin(words))
    per = ctx.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n"),
                                           F.countDistinct("term").alias("n_words"))
    kept = per.where(F.col("n_words") == len(set(words)))
    top = kept.orderBy(F.col("n").desc(), "left", "right").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), "left", "right")).cast("int")
                      .alias("rank"), "left", "right", "n")


def similar_words(spark: SparkSession, root: str, word: str | None = None, k: int = 20) -> DataFrame:
    """Words ranked by the number of distinct (left, right) contexts they share with
    ``word``, over the letters-only lower-cased token sequence."""
    word = (word or most_frequent_content_word(spark, root) or "").lower()
    toks = stored_tokens(spark, root).where(F.col("token").rlike(r"^\p{L}+$"))
    seq = _reindexed(_lower_terms(toks)).select("book_id", "idx", "term")
    ctx = _contexts(seq).select("term", "left", "right").distinct()
    seed = ctx.where(F.col("term") == word).select("left", "right")
    shared = ctx.where(F.col("term") != word).join(seed, ["left", "right"], "left_semi")
    counts = shared.groupBy("term").agg(F.count(F.lit(1)).alias("shared"))
    top = counts.orderBy(F.col("shared").desc(), "term").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("shared").desc(), "term")).cast("int").alias("rank"),
                      F.col("term").alias("word"), "shared")


def _xlogx_ratio(o: Column, e: Column) -> Column:
    return F.when(o > 0, o * F.log(o / e)).otherwise(F.lit(0.0))


def collocations(spark: SparkSession, root: str, k: int = 20, min_count: int = 2, min_len: int = 3,
                 stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Adjacent token pairs ranked by Dunning's log-likelihood ratio G2, over pairs
    seen at least ``min_count`` times whose tokens are long enough and not stop words."""
    toks = stored_tokens(spark, root)
    n_total = toks.count()
    unigrams = toks.groupBy("token").agg(F.count(F.lit(1)).alias("c"))
    seq = toks.select("book_id", F.col("pos").alias("idx"), F.col("token").alias("term"))
    pairs = _follow(seq, 1).where("w1 is not null").select(F.col("w0").alias("w1"), F.col("w1").alias("w2"))

    def ok(c: Column) -> Column:
        return (F.length(c) >= min_len) & ~F.lower(c).isin(list(stop_words))

    counted = pairs.where(ok(F.col("w1")) & ok(F.col("w2"))).groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    ca = unigrams.select(F.col("token").alias("w1"), F.col("c").alias("ca"))
    cb = unigrams.select(F.col("token").alias("w2"), F.col("c").alias("cb"))
    j = counted.join(ca, "w1").join(cb, "w2")
    N = F.lit(float(n_total))
    o11 = F.col("n").cast("double")
    o12 = F.col("ca") - o11
    o21 = F.col("cb") - o11
    o22 = N - o11 - o12 - o21
    r1, r2 = F.col("ca").cast("double"), N - F.col("ca")
    c1, c2 = F.col("cb").cast("double"), N - F.col("cb")
    g2 = F.lit(2.0) * (_xlogx_ratio(o11, r1 * c1 / N) + _xlogx_ratio(o12, r1 * c2 / N)
                       + _xlogx_ratio(o21, r2 * c1 / N) + _xlogx_ratio(o22, r2 * c2 / N))
    scored = j.select("w1", "w2", "n", g2.alias("g2"))
    top = scored.orderBy(F.col("g2").desc(), "w1", "w2").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("g2").desc(), "w1", "w2")).cast("int").alias("rank"),
                      "w1", "w2", "n", "g2")




# ---------------------------------------------------------------- reference SQL (DuckDB)

_STOP_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
_BOOK_TOKENS = f"(SELECT book_id, regexp_extract_all(text, '{TOKEN_PATTERN}') AS toks FROM books)"

BOOK_TOKENS_SQL = f"""SELECT book_id, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS pos, unnest(toks) AS token
FROM {_BOOK_TOKENS}"""

WORD_FREQUENCY_SQL = f"""WITH t AS (SELECT lower(unnest(toks)) AS term FROM {_BOOK_TOKENS}),
c AS (SELECT term, count(*) AS n FROM t GROUP BY term ORDER BY n DESC, term LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n FROM c"""

CONTENT_WORD_FREQUENCY_SQL = f"""WITH t AS (SELECT lower(unnest(toks)) AS term FROM {_BOOK_TOKENS}),
c AS (SELECT term, count(*) AS n FROM t WHERE regexp_matches(term, '[\\p{{L}}\\p{{N}}]')
      AND term NOT IN ({_STOP_SQL}) GROUP BY term ORDER BY n DESC, term LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n FROM c"""

LONG_AND_SUFFIX_WORDS_SQL = f"""WITH t AS (SELECT unnest(toks) AS word FROM {_BOOK_TOKENS})
SELECT word, CAST(length(word) AS INTEGER) AS n_chars, count(*) AS n, length(word) > 12 AS is_long,
 contains(word, 'ious') AS has_ious
FROM t WHERE regexp_matches(word, '\\p{{L}}') AND (length(word) > 12 OR contains(word, 'ious')) GROUP BY word"""

_POSITIONED = f"""(SELECT book_id, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS pos, unnest(toks) AS token
  FROM {_BOOK_TOKENS})"""

BOOK_SENTENCES_SQL = f"""WITH t AS (SELECT *, (NOT regexp_matches(token, '[\\p{{L}}\\p{{N}}_]') AND regexp_matches(token, '[.!?]'))::INT
  AS is_end FROM {_POSITIONED}),
s AS (SELECT *, coalesce(sum(is_end) OVER (PARTITION BY book_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING
  AND 1 PRECEDING), 0) AS sentence_no FROM t)
SELECT book_id, CAST(sentence_no AS BIGINT) AS sentence_no, CAST(count(*) AS INTEGER) AS n_tokens,
 string_agg(token, ' ' ORDER BY pos) AS text FROM s GROUP BY book_id, sentence_no"""

NGRAM_FREQUENCY_SQL = f"""WITH c AS (SELECT book_id, pos, lower(token) AS term FROM {_POSITIONED}
  WHERE regexp_matches(lower(token), '[\\p{{L}}\\p{{N}}]') AND lower(token) NOT IN ({_STOP_SQL})),
q AS (SELECT book_id, term, row_number() OVER (PARTITION BY book_id ORDER BY pos) AS idx FROM c),
g AS (SELECT 2 AS n, a.term || ' ' || b.term AS gram FROM q a JOIN q b ON a.book_id = b.book_id AND b.idx = a.idx + 1
      UNION ALL
      SELECT 3, a.term || ' ' || b.term || ' ' || c.term FROM q a JOIN q b ON a.book_id = b.book_id AND b.idx = a.idx + 1
      JOIN q c ON a.book_id = c.book_id AND c.idx = a.idx + 2),
k AS (SELECT n, gram, count(*) AS count FROM g GROUP BY n, gram)
SELECT CAST(n AS INTEGER) AS n, CAST(rank AS INTEGER) AS rank, gram, count FROM (
 SELECT *, row_number() OVER (PARTITION BY n ORDER BY count DESC, gram) AS rank FROM k) WHERE rank <= 20"""

COLLOCATIONS_SQL = f"""WITH t AS {_POSITIONED},
u AS (SELECT token, count(*) AS c FROM t GROUP BY token),
tot AS (SELECT count(*)::DOUBLE AS n FROM t),
p AS (SELECT a.token AS w1, b.token AS w2, count(*) AS n FROM t a JOIN t b ON a.book_id = b.book_id AND b.pos = a.pos + 1
      WHERE length(a.token) >= 3 AND length(b.token) >= 3 AND lower(a.token) NOT IN ({_STOP_SQL})
        AND lower(b.token) NOT IN ({_STOP_SQL}) GROUP BY 1, 2 HAVING count(*) >= 2),
o AS (SELECT p.w1, p.w2, p.n, p.n::DOUBLE AS o11, ua.c - p.n AS o12, ub.c - p.n AS o21,
        tot.n - p.n - (ua.c - p.n) - (ub.c - p.n) AS o22, ua.c::DOUBLE AS r1, tot.n - ua.c AS r2,
        ub.c::DOUBLE AS c1, tot.n - ub.c AS c2, tot.n AS nn
      FROM p JOIN u ua ON ua.token = p.w1 JOIN u ub ON ub.token = p.w2 CROSS JOIN tot),
g AS (SELECT w1, w2, n, 2 * (
  CASE WHEN o11 > 0 THEN o11 * ln(o11 / (r1 * c1 / nn)) ELSE 0 END +
  CASE WHEN o12 > 0 THEN o12 * ln(o12 / (r1 * c2 / nn)) ELSE 0 END +
  CASE WHEN o21 > 0 THEN o21 * ln(o21 / (r2 * c1 / nn)) ELSE 0 END +
  CASE WHEN o22 > 0 THEN o22 * ln(o22 / (r2 * c2 / nn)) ELSE 0 END) AS g2 FROM o)
SELECT CAST(row_number() OVER (ORDER BY g2 DESC, w1, w2) AS INTEGER) AS rank, w1, w2, n, g2
FROM (SELECT * FROM g ORDER BY g2 DESC, w1, w2 LIMIT 20)"""

_CONTENT_COUNTS = f"""(SELECT lower(token) AS term, count(*) AS n FROM {_POSITIONED}
  WHERE regexp_matches(lower(token), '[\\p{{L}}\\p{{N}}]') AND lower(token) NOT IN ({_STOP_SQL}) GROUP BY 1)"""

COMMON_CONTEXTS_SQL = f"""WITH t AS (SELECT book_id, pos, lower(token) AS token FROM {_POSITIONED}),
w AS (SELECT term FROM {_CONTENT_COUNTS} ORDER BY n DESC, term LIMIT 2),
c AS (SELECT a.token AS term, p.token AS "left", n.token AS "right" FROM t a
  JOIN t p ON p.book_id = a.book_id AND p.pos = a.pos - 1 JOIN t n ON n.book_id = a.book_id AND n.pos = a.pos + 1
  WHERE a.token IN (SELECT term FROM w)),
g AS (SELECT "left", "right", count(*) AS n FROM c GROUP BY 1, 2 HAVING count(DISTINCT term) = (SELECT count(*) FROM w))
SELECT CAST(row_number() OVER (ORDER BY n DESC, "left", "right") AS INTEGER) AS rank, "left", "right", n
FROM (SELECT * FROM g ORDER BY n DESC, "left", "right" LIMIT 20)"""

SIMILAR_WORDS_SQL = f"""WITH s AS (SELECT term FROM {_CONTENT_COUNTS} ORDER BY n DESC, term LIMIT 1),
q AS (SELECT book_id, lower(token) AS term, row_number() OVER (PARTITION BY book_id ORDER BY pos) AS idx
  FROM {_POSITIONED} WHERE regexp_full_match(token, '\\p{{L}}+')),
c AS (SELECT DISTINCT a.term, p.term AS l, n.term AS r FROM q a JOIN q p ON p.book_id = a.book_id AND p.idx = a.idx - 1
  JOIN q n ON n.book_id = a.book_id AND n.idx = a.idx + 1),
sc AS (SELECT l, r FROM c WHERE term = (SELECT term FROM s)),
g AS (SELECT c.term AS word, count(*) AS shared FROM c JOIN sc ON c.l = sc.l AND c.r = sc.r
  WHERE c.term <> (SELECT term FROM s) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY shared DESC, word) AS INTEGER) AS rank, word, shared
FROM (SELECT * FROM g ORDER BY shared DESC, word LIMIT 20)"""

CONCORDANCE_SQL = f"""WITH t AS {_POSITIONED},
s AS (SELECT term FROM {_CONTENT_COUNTS} ORDER BY n DESC, term LIMIT 1),
m AS (SELECT book_id, pos, token, greatest(CAST(floor((79 - length(token) - 2) / 2) AS INTEGER), 0) AS half
  FROM t WHERE lower(token) = (SELECT term FROM s)),
ctx AS (SELECT m.book_id, m.pos,
  coalesce(string_agg(t.token, ' ' ORDER BY t.pos) FILTER (WHERE t.pos < m.pos), '') AS l,
  coalesce(string_agg(t.token, ' ' ORDER BY t.pos) FILTER (WHERE t.pos > m.pos), '') AS r
  FROM m JOIN t ON t.book_id = m.book_id AND t.pos BETWEEN m.pos - 10 AND m.pos + 10 AND t.pos <> m.pos
  GROUP BY m.book_id, m.pos)
SELECT m.book_id, m.pos, lpad(right(coalesce(ctx.l, ''), half), half, ' ') || ' ' || m.token || ' '
  || left(coalesce(ctx.r, ''), half) AS line
FROM m LEFT JOIN ctx ON ctx.book_id = m.book_id AND ctx.pos = m.pos"""
