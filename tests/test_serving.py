"""Serving submitted forms in several runs: nothing is lost, and nothing is stored twice."""

from __future__ import annotations

import tempfile

import pytest

from advisor.plans.service import serve_new_requests
from advisor.sources.snapshots import read_current
from advisor.sources.tables import read_needs, read_new_requests, read_notifications, read_products


@pytest.mark.parametrize("from_snapshot", [False, True])
def test_later_runs_keep_earlier_forms_once(spark, odd_dir, from_snapshot):
    out = tempfile.mkdtemp(prefix="serving-")
    needs = read_needs(spark, odd_dir)
    forms = read_new_requests(spark, odd_dir).filter("client_id IS NOT NULL").dropDuplicates(["request_ref"]).orderBy("request_ref")
    first, second = forms.limit(3), forms.limit(5)  # the second run repeats the first one's forms
    before = needs.count()
    for forms, appended in ((first, 3), (second, 5), (second, 5)):
        table = read_current(spark, f"{out}/needs") if from_snapshot else None
        serve_new_requests(forms, needs if table is None else table, read_notifications(spark, odd_dir),
                           read_products(spark, odd_dir), out)
        ids = [r["id"] for r in read_current(spark, f"{out}/needs").select("id").collect()]
        assert len(ids) == len(set(ids)) == before + appended
        sent = spark.read.parquet(f"{out}/announced")
        assert sent.count() == appended == sent.select("offset").distinct().count()
        assert {r[0] for r in sent.select("partition").collect()} == {-1}
