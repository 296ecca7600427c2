"""Document quality rules kept as a ledger of failure bits, in DataFrame functions only.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule, so a policy (a versioned set of rules) is a bit mask: applying another version, or
asking what each rule rejects on its own, never reads the texts again.

Words are runs of characters other than ASCII white space. A null or empty text has no words, all
measurements 0 and fails ``few_words``. Repeated rows each get their own result; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.llm.common import SPACE, pick, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Rule name -> condition under which a document fails. The position is the rule's bit; add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 20 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars > 20 * n_words or word_chars < 2 * n_words",
}

# Policy version -> the rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every document, under ``<id_col>``.

    Windows of five words are compared by 64-bit hashes within one document.
    """
    text = text_or_empty()
    has_word = lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0
    counted = pick(docs, id=id_col, text=text_col).select(
        "id",
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.transform(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"),
    )
    following = ", ".join(f"get(words, i + {k})" for k in range(1, WINDOW))
    windows = counted.select(
        "id", "word_chars", "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size("words").alias("n_words"),
        F.expr(f"transform(slice(words, 1, greatest(size(words) - {WINDOW - 1}, 0)), (w, i) -> xxhash64(w, {following}))").alias("windows"),
    )
    ranked = windows.withColumn("ranked", F.expr(
        "case when size(array_distinct(windows)) < size(windows)"
        " then array_sort(transform(windows, (h, i) -> struct(h as h, i as i))) else array() end"
    ))
    # A window is repeated when a neighbour in hash order has the same hash.
    starts = ranked.withColumn("starts", F.expr(
        "array_sort(transform(filter(ranked, (w, i) -> w.h = get(ranked, i - 1).h or w.h = get(ranked, i + 1).h), w -> w.i))"
    ))
    covered = F.expr(
        f"aggregate(zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least({WINDOW}, coalesce(b - a, {WINDOW}))), 0, (s, x) -> s + x)"
    )
    return starts.select(
        F.col("id").alias(id_col),
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")],
        F.when(F.size("starts") > 0, covered).otherwise(0).cast("long").alias("n_repeat_words"),
        F.col("n_lines").cast("long").alias("n_lines"),
    )


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failures``, one bit per failed rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failures", failures)


def apply_policy(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Add ``kept``: true where no rule of the policy version failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(mask(POLICIES[version])) == 0)


def ablation(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, at most one row per combination of rules.
    """
    spark = ledger.sparkSession
    policy = mask(POLICIES[version])
    rules = spark.createDataFrame([(rule, mask((rule,))) for rule in POLICIES[version]], "rule string, bit long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(policy).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    return (
        patterns.join(F.broadcast(rules), F.col("failed").bitwiseAND(F.col("bit")) != 0)
        .groupBy("rule")
        .agg(F.sum("n").alias("n_failed"), F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))
    )
