"""Find personal data in documents, and learn from it where more identifiers stand.

Four kinds have a fixed form: email and IP addresses, payment card numbers and
international phone numbers. They seed a bootstrapped extraction: every token that
holds a digit or an @, or stands where a secret does, is an instance, and the words
before it together with its shape are its pattern. Patterns that mostly surround known
instances are trusted, their other instances become known, and these in turn support
more patterns, until no new one is found. What the trusted patterns find beyond the
fixed forms is reported as kind ``id``.

Everything is built-in Spark expressions. One pass over the texts keeps only the
matches; the graph of patterns and instances is far smaller than the texts. Common
patterns and repeated instances are counted before any shuffle.

Null and empty texts hold nothing. Repeated rows are reported once each, null
doc_ids included. An empty table gives an empty result. Very long texts are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

# Each form starts either where a run of its characters starts or where the last
# match ended, and never gives back what it took: the same matches as the plain
# greedy form, found in linear time and without deep recursion.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
SECRET_NAMES = "(?i:password|passwd|secret|token|api_key)"
# Tokens that can share a pattern with a seed: with a digit or an @, or letters alone where a secret stands.
CANDIDATE = (r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*+"
             rf"|[\"'(]*+{SECRET_NAMES}[=:]\S++"
             rf"|(?<=[=:]\s{{1,20}})(?<={SECRET_NAMES}\s{{0,20}}[=:]\s{{1,20}})\S++)")
# Words before a secret value, and the public form of access key ids: seeds beside the four kinds.
CUE = r"(?i)(?:^|[^a-z])(?:password|passwd|secret|token|api_key)\s*[=:]$"
SECRET = r"(?i)^[\"'(]*(?:(?:password|passwd|secret|token|api_key)[=:]\S+|(?-i:AKIA[0-9A-Z]{16})\W*)$"
KINDS = ("email", "ip", "card", "phone", "id")


def blocks(items: Column) -> Column:
    """The array cut into consecutive runs, about as many as each holds items; one empty run for an empty array.

    Running totals are kept per run, so that a text's time hardly grows with the number of its matches.
    """
    def cut(all_items: Column) -> Column:
        n = F.greatest(F.size(all_items), F.lit(1))
        size = F.ceil(F.sqrt(n)).cast("int")
        return F.transform(F.sequence(F.lit(1), n, size), lambda i: F.slice(all_items, i, size))

    return F.transform(F.array(items), cut)[0]


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with start (code points), value and the text before each."""
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.arrays_zip(value.alias("value"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(value)).alias("before"))
    empty = F.expr("cast(array() as array<struct<start:int,value:string,before:string>>)")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        return F.struct(
            (start + F.length(m["value"])).alias("at"),
            F.concat(state["all"], F.array(F.struct(start.alias("start"), m["value"].alias("value"), m["before"].alias("before")))).alias("all"))

    def add_block(done: Column, block: Column) -> Column:
        return F.concat(done, F.array(F.aggregate(block, F.struct(F.element_at(done, -1)["at"].alias("at"), empty.alias("all")), add)))

    return F.aggregate(blocks(found), F.array(F.struct(F.lit(0).alias("at"), empty.alias("all"))), add_block,
                       lambda done: F.flatten(done["all"]))


def _luhn(digits: Column) -> Column:
    value = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.floor(c.cast("int") / 5) + (c.cast("int") * 2) % 10).cast("int"))
    return F.aggregate(value, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_forms(text: Column) -> Column:
    """Spans (start, rank, end) of the four fixed kinds; ``rank`` is the place in ``KINDS``."""
    n = lambda m: F.length(_digits(m["value"]))
    rules = (
        (EMAIL, text.contains("@"), lambda m: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: m["value"].rlike(IP_PARTS)),
        (CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), lambda m: F.when(n(m).between(14, 19), _luhn(_digits(m["value"]))).otherwise(False)),
        (PHONE, text.rlike(r"\+[0-9]"), lambda m: n(m).between(10, 15)),
    )
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")

    def spans(rank: int, pattern: str, there: Column, valid) -> Column:
        found = F.transform(F.filter(matches(text, pattern), valid), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["value"])).alias("end")))
        return F.when(there, found).otherwise(none)

    return F.sort_array(F.concat(*[spans(rank, *rule) for rank, rule in enumerate(rules)]))


def _shape(value: Column) -> Column:
    """Digits as 9; letters and digits mixed as x; any address as x@x; the word before = or : is kept."""
    cue = F.regexp_extract(value, r"^([A-Za-z_]++[=:])", 1)
    rest = F.substring(value, F.length(cue) + 1, F.length(value))
    mixed = F.regexp_replace(rest, "[0-9A-Za-z]++", "x")
    return F.concat(F.lower(cue), F.when(rest.contains("@"), F.regexp_replace(mixed, r"x(?:[._%+-]++x)*+@x(?:[.-]++x)*+", "x@x"))
                    .when(rest.rlike("[A-Za-z]"), mixed)
                    .otherwise(F.regexp_replace(rest, "[0-9]", "9")))


def _with_cover(tokens: Column, fixed: Column) -> Column:
    """The tokens without outer quotes and stops, each with the token before it and whether a fixed form covers it."""
    def core(m: Column) -> Column:
        bare = F.regexp_replace(m["value"], r"^[\"']+", "")
        return F.struct((m["start"] + F.length(m["value"]) - F.length(bare)).alias("start"),
                        F.regexp_replace(bare, r"[.,;:!?\"']++$", "").alias("value"), m["value"].alias("whole"),
                        F.substring_index(F.rtrim(F.translate(F.right(m["before"], F.lit(80)), "\n\r\t", "   ")), " ", -2).alias("before"))

    def mark(block: Column) -> Column:
        first, last = F.element_at(block, 1), F.element_at(block, -1)
        near = F.filter(fixed, lambda s: (s["start"] < last["start"] + F.length(last["value"])) & (s["end"] > first["start"]))
        return F.transform(F.array(near), lambda spans: F.transform(block, lambda t: F.struct(
            t["start"].alias("start"), t["value"].alias("value"), t["before"].alias("before"), t["previous"].alias("previous"),
            F.exists(spans, lambda s: (s["start"] < t["start"] + F.length(t["value"])) & (s["end"] > t["start"])).alias("covered"))))[0]

    def with_previous(all_tokens: Column) -> Column:
        earlier = F.concat(F.array(F.lit("")), all_tokens["whole"])
        return F.transform(F.arrays_zip(all_tokens.alias("t"), F.slice(earlier, F.lit(1), F.size(all_tokens)).alias("previous")), lambda z: F.struct(
            z["t"]["start"].alias("start"), z["t"]["value"].alias("value"), z["t"]["before"].alias("before"), z["previous"].alias("previous")))

    paired = F.transform(F.array(F.transform(tokens, core)), with_previous)[0]
    return F.flatten(F.transform(F.filter(blocks(paired), lambda block: F.size(block) > 0), mark))


def scan_texts(docs: DataFrame) -> DataFrame:
    """One pass over the texts: row, doc_id, spans of the fixed kinds, and all tokens that can be instances."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), fixed_forms(text).alias("fixed"))
    return found.select("row", "doc_id", "fixed", F.when(
        F.col("text").rlike(f"[0-9@]|{SECRET_NAMES}"), _with_cover(matches(F.col("text"), CANDIDATE), F.col("fixed"))).alias("tokens"))


def instances(scanned: DataFrame) -> DataFrame:
    """Tokens that can be instances: row, start, end, value, pattern, and whether a seed covers them."""
    t = scanned.select("row", F.explode("tokens").alias("t")).select("row", "t.*").where(F.length("value") > 0)
    previous = F.when(F.trim("before") != "", F.col("before")).otherwise(F.col("previous"))
    last = F.substring_index(previous, " ", -1)
    t = t.withColumn("cue", F.when(last.rlike("[A-Za-z0-9]"), last).otherwise(previous))
    return t.select(
        "row", "start", (F.col("start") + F.length("value")).alias("end"), "value", "covered",
        (F.col("covered") | F.col("cue").rlike(CUE) | F.col("value").rlike(SECRET)).alias("seed"),
        F.concat_ws(" ", F.regexp_replace(F.lower("cue"), "[0-9]", "9"), _shape(F.col("value"))).alias("pattern"))


def trusted_patterns(found: DataFrame, support: int = 3, confidence: float = 0.6, least_length: int = 7) -> DataFrame:
    """Patterns whose distinct instances are known in at least ``support`` cases and a share of ``confidence``.

    After each round the instances of trusted patterns are known too; rounds go on until one adds no pattern. Values
    of fewer than ``least_length`` characters are no evidence, as the same few digits stand in many unrelated places;
    a trusted pattern finds them all the same.
    """
    graph = found.where(F.length("value") >= least_length).groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    graph = graph.checkpoint()
    known = graph.where("seed").select("value").distinct()
    before = 0
    while True:
        marked = graph.join(known.withColumn("known", F.lit(1)), "value", "left")
        trusted = marked.groupBy("pattern").agg(F.count("known").alias("hits"), F.count(F.lit(1)).alias("total")).where(
            (F.col("hits") >= support) & (F.col("hits") >= F.col("total") * confidence)).select("pattern").checkpoint()
        patterns = trusted.count()
        if patterns == before:
            return trusted
        before = patterns
        known = graph.join(trusted, "pattern", "left_semi").select("value").unionByName(graph.where("seed").select("value")).distinct()


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document: row, doc_id, ``fixed`` (the four kinds) and ``spans`` (all)."""
    checkpoint_root(docs.sparkSession)
    scanned = scan_texts(docs).checkpoint()
    found = instances(scanned)
    more = found.where(~F.col("covered")).join(trusted_patterns(found), "pattern", "left_semi")
    seeds = found.where("seed and not covered")
    learned = more.unionByName(seeds.select(more.columns)).groupBy("row").agg(F.collect_set(F.struct(
        "start", F.lit(KINDS.index("id")).alias("rank"), "end")).alias("learned"))
    spans = F.when(F.col("learned").isNull(), F.col("fixed")).otherwise(F.sort_array(F.concat("fixed", "learned")))
    return scanned.select("row", "doc_id", "fixed").join(learned, "row", "left").select(
        "row", "doc_id", "fixed", spans.alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets.

    Spans depend on the text alone, so they are joined by its hash: rows without an id are masked too.
    """
    hashed = F.xxhash64("text")
    found = find_private_data(docs.select(hashed.alias("doc_id"), "text")).where(F.size("spans") > 0).groupBy(
        F.col("doc_id").alias("__text")).agg(F.max("spans").alias("__spans"))
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    text = F.col("text")

    def cut(state: Column, s: Column) -> Column:
        piece = F.when(s["start"] >= state["at"], F.concat(
            F.substring(state["part"], state["at"] - state["from"] + 1, s["start"] - state["at"]), F.element_at(kinds, s["rank"] + 1))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["text"], piece).alias("text"),
                        state["from"].alias("from"), state["part"].alias("part"))

    def cut_block(done: Column, block: Column) -> Column:
        at = F.element_at(done, -1)["at"]
        part = F.substring(text, at + 1, F.greatest(F.array_max(block["end"]) - at, F.lit(0)))
        return F.concat(done, F.array(F.aggregate(block, F.struct(at.alias("at"), F.lit("").alias("text"), at.alias("from"), part.alias("part")), cut)))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"), F.lit(0).alias("from"), F.lit("").alias("part"))
    masked = F.aggregate(blocks(F.col("__spans")), F.array(nothing), cut_block, lambda done: F.concat(
        F.array_join(done["text"], ""), F.substring(text, F.element_at(done, -1)["at"] + 1, F.length(text))))
    return docs.withColumn("__text", hashed).join(found, "__text", "left").withColumn(
        "text", F.when(F.col("__spans").isNull(), text).otherwise(masked)).select(docs.columns)


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the fixed kinds, a digest of their spans, and all spans."""
    found = find_private_data(read_table(spark, root, "documents"))

    def count(rank: int) -> Column:
        return F.size(F.filter("fixed", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return found.select("doc_id", *[count(r) for r in range(4)], F.sha2(written("fixed"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
