"""Scores, grade bands and decisions for applicant records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject letters in column order: maths, physics, chemistry, biology,
# literature, history, geography, language.
SUBJECTS = ("t", "l", "h", "s", "v", "x", "d", "n")
# Weight of each subject in the yearly average (maths and literature count twice).
SUBJECT_WEIGHTS = (2, 1, 1, 1, 2, 1, 1, 1)
# Grade bands, each closed on the left: (label, lower bound).
GRADE_BANDS = (("Y", None), ("TB", 5.0), ("K", 6.5), ("G", 8.0), ("XS", 9.0))
GRADES = tuple(label for label, _ in GRADE_BANDS)

MARK_COLUMNS = tuple(f"{s}{y}" for y in range(1, 7) for s in SUBJECTS)
ENTRANCE_COLUMNS = ("dh1", "dh2", "dh3")


def weighted_average_sql(suffix: int | str, weights: Sequence[int] = SUBJECT_WEIGHTS) -> str:
    """(2t + l + h + s + 2v + x + d + n) / 10 for one year, summed left to right."""
    terms = [f"{s}{suffix}" if w == 1 else f"{w} * {s}{suffix}" for s, w in zip(SUBJECTS, weights)]
    return f"({' + '.join(terms)}) / {float(sum(weights))!r}D"


def weighted_average(suffix: int | str, weights: Sequence[int] = SUBJECT_WEIGHTS) -> Column:
    return F.expr(weighted_average_sql(suffix, weights))


def grade_sql(score_sql: str, bands=GRADE_BANDS) -> str:
    """Label of the highest band whose lower bound the score reaches; null stays null."""
    whens = [f"WHEN {score_sql} >= {lower!r}D THEN '{label}'" for label, lower in reversed(bands) if lower is not None]
    lowest = [label for label, lower in bands if lower is None][0]
    return f"CASE {' '.join(whens)} WHEN {score_sql} IS NOT NULL THEN '{lowest}' END"


def grade(score: Column | str, bands=GRADE_BANDS) -> Column:
    """Grade a score column (or a column name) by the bands."""
    if isinstance(score, str):
        return F.expr(grade_sql(f"`{score}`", bands))
    expr = None
    for label, lower in reversed(bands):
        cond = score.isNotNull() if lower is None else score >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rescale(score: Column, source_max: float = 10.0, target_max: float = 4.0) -> Column:
    """Map a score on [0, source_max] to [0, target_max], as score / 10 * 4."""
    return score / F.lit(source_max) * F.lit(target_max)


# Entrance score weighted by exam group: A and A1 double the first exam, B the
# second, any other group (or none) weighs the three equally.
ADMISSION_SCORE_SQL = ("CASE WHEN kt IN ('A', 'A1') THEN (2 * dh1 + dh2 + dh3) / 4.0D "
                       "WHEN kt = 'B' THEN (dh1 + 2 * dh2 + dh3) / 4.0D "
                       "ELSE (dh1 + dh2 + dh3) / 3.0D END")


def admission_score(group: Column) -> Column:
    dh1, dh2, dh3 = F.col("dh1"), F.col("dh2"), F.col("dh3")
    return (
        F.when(group.isin("A", "A1"), (F.lit(2) * dh1 + dh2 + dh3) / F.lit(4.0))
        .when(group == F.lit("B"), (dh1 + F.lit(2) * dh2 + dh3) / F.lit(4.0))
        .otherwise((dh1 + dh2 + dh3) / F.lit(3.0))
    )


def unweighted_score() -> Column:
    return (F.col("dh1") + F.col("dh2") + F.col("dh3")) / F.lit(3.0)


def pass_flag(score: Column, threshold: float = 5.0) -> Column:
    """1 when the score reaches the threshold, 0 below it, null when unknown."""
    return F.when(score >= F.lit(threshold), F.lit(1)).when(score < F.lit(threshold), F.lit(0))


def pass_flag_sql(score_sql: str, threshold: float = 5.0) -> str:
    return f"CASE WHEN ({score_sql}) >= {threshold!r}D THEN 1 WHEN ({score_sql}) < {threshold!r}D THEN 0 END"
