"""Collocations against plain counting, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from metacohort.llm import collocations


def expected(rows: list[tuple], least: int) -> dict[tuple[str, str], tuple[int, int, int, int, int]]:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p for p in counts if counts[p] >= least and len(p) > 2}
    out = {}
    for phrase in frequent:
        lang, *words = phrase
        around = [q for q in frequent if q[0] == lang and len(q) > len(phrase) and counts[q] >= counts[phrase]]
        if any(q[i : i + len(words)] == tuple(words) for q in around for i in range(1, len(q))):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * counts[phrase] * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out[lang, " ".join(words)] = (counts[phrase], left, right, total[lang], score)
    return out


def test_collocations_match_plain_counting(spark):
    random = np.random.default_rng(1)
    rows = [(None, "aa"), ("", "aa"), (" .\t!", None), ("É é É é. É é", "aa"), ("New  York\tcity New york CITY, new york", "aa")] * 9
    for i in range(300):
        words = random.zipf(1.6, random.integers(1, 60)) % 40
        rows.append((" ".join(f"W{w}" + ("," if w == 7 else "") for w in words), ["aa", "bb", None, "und"][i % 4]))
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, phrase string").repartition(4)
    wanted = expected(rows, 9)
    assert len(wanted) > 50
    for sample in (0.3, 0.0001, 1.0):  # the result must not depend on what the sample proposes
        found = collocations.collocations(docs, 9, sample=sample).collect()
        assert {(r.lang, r.phrase): tuple(r)[2:] for r in found} == wanted and len(found) == len(wanted)
    ranked = collocations.strongest(collocations.collocations(docs, 9), 5).collect()
    for lang in ("aa", "bb", "und"):
        best = sorted((-v[4], -v[0], p.encode()) for (of, p), v in wanted.items() if of == lang)[:5]
        assert [r.phrase.encode() for r in sorted(ranked, key=lambda r: r.rank) if r.lang == lang] == [b[2] for b in best]
    assert collocations.collocations(docs.limit(0)).count() == 0
