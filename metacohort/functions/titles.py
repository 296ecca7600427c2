"""Sample-title rule: which disease group a manifest title belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three disease groups of the cohort, as they appear after "Stool sample from ".
CONDITIONS = ("controls", "advanced adenoma", "carcinoma")
TITLE_PREFIX = "Stool sample from "
GROUP_TITLES = {"controls": "Controls", "advanced adenoma": "Advanced Adenoma", "carcinoma": "Carcinoma"}


def normalized_title(title: str | Column) -> Column:
    """Trimmed, lower-case title with no-break spaces turned into spaces and runs of spaces collapsed."""
    c = F.col(title) if isinstance(title, str) else title
    spaced = F.regexp_replace(F.regexp_replace(c, "\u00a0", " "), " {2,}", " ")
    return F.lower(F.regexp_replace(spaced, "^\\s+|\\s+$", ""))


def title_condition(title: str | Column) -> Column:
    """'controls', 'advanced adenoma' or 'carcinoma' when the title passes the rule, else NULL."""
    t = normalized_title(title)
    pattern = "^stool sample from (" + "|".join(CONDITIONS) + ")$"
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))


def canonical_title(condition: str | Column) -> Column:
    c = F.col(condition) if isinstance(condition, str) else condition
    return F.concat(F.lit(TITLE_PREFIX), c)


def group_title(condition: str | Column) -> Column:
    """Controls, Carcinoma or Advanced Adenoma for a condition."""
    c = F.col(condition) if isinstance(condition, str) else condition
    out = None
    for cond, name in GROUP_TITLES.items():
        out = F.when(c == cond, name) if out is None else out.when(c == cond, name)
    return out
