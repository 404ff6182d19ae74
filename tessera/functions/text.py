"""Tokens, case folding and the stop-word list used by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of letters, digits and underscore (any script,
# accents included) or a maximal run of any other non-white-space characters.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"

# The standard English stop-word list (179 words), in its usual order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours "
    "yourself yourselves he him his himself she she's her hers herself it it's its itself "
    "they them their theirs themselves what which who whom this that that'll these those "
    "am is are was were be been being have has had having do does did doing a an the and "
    "but if or because as until while of at by for with about against between into through "
    "during before after above below to from up down in out on off over under again "
    "further then once here there when where why how all any both each few more most other "
    "some such no nor not only own same so than too very s t can will just don don't "
    "should should've now d ll m o re ve y ain aren aren't couldn couldn't didn didn't "
    "doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma mightn mightn't "
    "mustn mustn't needn needn't shan shan't shouldn shouldn't wasn wasn't weren weren't "
    "won won't wouldn wouldn't"
).split()


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0)


def occurrences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every token of every document as a row, for counting: no positions, so nothing is shuffled.

    Texts are taken apart line by line, as no token holds a line end."""
    lines = docs.select(F.explode(F.split(F.col(text), "\n")).alias("line"))
    return lines.select(F.explode(tokens("line")).alias("token"))


def has_letter_or_digit(token: Column) -> Column:
    return token.rlike(r"[\p{L}\p{N}]")


def has_letter(token: Column) -> Column:
    return token.rlike(r"\p{L}")
