"""Collects the reference SQL constants that sit beside the jobs.

A constant ``<JOB>_SQL`` in a plans module is the DuckDB statement for job ``<job>``.
"""

from __future__ import annotations

from metacohort.plans import cohort, genes, profiles, reads, streams, variants

MODULES = (cohort, profiles, reads, genes, variants, streams)


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
