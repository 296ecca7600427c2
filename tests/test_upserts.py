"""Re-running upserts and replaying committed versions leave tables unchanged."""

from __future__ import annotations

import tempfile

from metacohort.plans import streams, variants
from metacohort.sources import versioned
from tests.compare import assert_same_rows


def test_manifest_upsert_rerun_is_unchanged(spark, sf001):
    first = [tuple(r) for r in streams.upsert_run_manifest(spark, sf001).collect()]
    second = [tuple(r) for r in streams.upsert_run_manifest(spark, sf001).collect()]
    assert_same_rows(first, second)
    assert len({r[0] for r in first}) == len(first)


def test_variant_ingest_rerun_is_unchanged(spark, sf001):
    first = [tuple(r) for r in variants.ingest_variants(spark, sf001).collect()]
    second = [tuple(r) for r in variants.ingest_variants(spark, sf001).collect()]
    assert_same_rows(first, second)
    assert len({(r[0], r[1]) for r in first}) == len(first)


def test_explicit_version_commit_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/t"
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "y"), (2, "z")], "k int, v string")
    merge = versioned.replace_by_key(["k"])
    versioned.upsert(spark, root, a, merge, version=1)
    versioned.upsert(spark, root, b, merge, version=2)
    versioned.upsert(spark, root, a, merge, version=2)  # a replayed batch: already committed
    assert versioned.committed_versions(spark, root) == [1, 2]
    assert sorted(tuple(r) for r in versioned.read_current(spark, root).collect()) == [(1, "y"), (2, "z")]
