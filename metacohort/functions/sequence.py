"""Nucleotide and quality-string expressions.

Everything here is a native Column expression: no Python runs per row.
Quality strings are Phred+33, so a base's Phred value is its character code minus 33.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADAPTER = "AGATCGGAAGAGC"  # Illumina universal adapter prefix


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revcomp(seq: str | Column) -> Column:
    """Reverse complement of an upper-case nucleotide string (N and other letters map to themselves)."""
    return F.reverse(F.translate(col(seq), "ACGT", "TGCA"))


def count_of(s: str | Column, chars: str) -> Column:
    """Number of characters of ``s`` that are in ``chars``."""
    c = col(s)
    # Looking for one letter is faster than translating each.
    return F.length(c) - F.length(F.replace(c, F.lit(chars), F.lit("")) if len(chars) == 1 else F.translate(c, chars, ""))


def _char_class(lo: int, hi: int) -> str:
    return "[\\x{%x}-\\x{%x}]" % (lo, hi)


def phred_below(qual: str | Column, q: int) -> Column:
    """Number of quality characters with Phred < q."""
    return F.regexp_count(col(qual), F.lit(_char_class(0, 32 + q)))


def phred_at_least(qual: str | Column, q: int) -> Column:
    """Number of quality characters with Phred >= q."""
    return F.length(col(qual)) - phred_below(qual, q)


def strip_low_quality_tail(qual: str | Column, min_q: int) -> Column:
    """Quality string without its longest 3' suffix of bases below ``min_q``."""
    return F.regexp_replace(col(qual), F.lit(_char_class(0, 32 + min_q) + "+$"), F.lit(""))


def phred_values(qual: str | Column) -> Column:
    """ARRAY<INT> of Phred values of a quality string."""
    return F.transform(F.split(col(qual), ""), lambda ch: F.ascii(ch) - F.lit(33))


def phred_sum(qual: str | Column) -> Column:
    """Sum of the Phred values of a quality string."""
    return F.aggregate(phred_values(qual), F.lit(0).cast("long"), lambda acc, x: acc + x)


def is_valid_bases(seq: str | Column) -> Column:
    """Non-empty and only A, C, G, T or N in any case."""
    return F.upper(col(seq)).rlike("^[ACGTN]+\\z")


def windows(seq: str | Column, k: int) -> Column:
    """ARRAY<STRING> of every k-long window, in order, from one regex pass (a lookahead capture).

    ``substring`` at every offset would rescan the string from its start each time.
    """
    return F.regexp_extract_all(col(seq), F.lit("(?=(.{%d}))" % k), 1)


def canonical(window: str | Column) -> Column:
    """Lesser (byte order) of a window and its reverse complement."""
    return F.least(col(window), revcomp(window))


def codons(seq: str | Column, frame: str | Column | int) -> Column:
    """ARRAY<STRING> of the complete codons of a reading frame (0, 1 or 2)."""
    f = F.lit(frame) if isinstance(frame, int) else col(frame)
    return F.regexp_extract_all(F.substring(col(seq), f + 1, 1 << 30), F.lit("(...)"), 1)
