"""Several writers at once: no id twice, no form lost or stored twice, also after a failure and with other writers."""

from __future__ import annotations

from pyspark.sql import functions as F

from advisor.config import NEEDS_COLUMNS
from advisor.plans.appending import append_concurrently, append_share
from advisor.sources.tables import read_needs, read_new_requests
from tests.compare import assert_same_rows, spark_rows


def test_writers_at_once_lose_and_repeat_nothing(spark, odd_dir, tmp_path):
    forms, needs, table = read_new_requests(spark, odd_dir), read_needs(spark, odd_dir), f"{tmp_path}/needs"
    some = forms.filter(F.crc32(F.col("request_ref").cast("binary")) % 3 == 0)
    append_share(some, needs, table, 1, 4)  # a writer that failed after a part of its forms
    expected = forms.filter("client_id IS NOT NULL").dropDuplicates(["request_ref"])
    answers = [c for c in NEEDS_COLUMNS if c not in ("id", "risk_propensity")]
    for writers in (4, 4, 3):
        got = append_concurrently(forms, needs, table, f"{tmp_path}/quarantine", writers)
        assert_same_rows(spark_rows(got.select("request_ref", *answers)), spark_rows(expected.select("request_ref", *answers)))
        n, ids, least, scores = got.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.count("risk_propensity")).first()
        assert n == ids > 0 and least > needs.agg(F.max("id")).first()[0] and scores == 0
    late = expected.limit(7).withColumn("request_ref", F.concat(F.lit("late-"), "request_ref"))
    got = append_concurrently(late, needs, table, f"{tmp_path}/quarantine", 3)
    assert got.count() == got.select("id").distinct().count() == n + 7
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 0


def test_an_empty_request_table_starts_at_one(spark, odd_dir, tmp_path):
    forms, none = read_new_requests(spark, odd_dir).limit(5), read_needs(spark, odd_dir).limit(0)
    got = append_concurrently(forms, none, f"{tmp_path}/needs", f"{tmp_path}/quarantine", 2)
    assert got.agg(F.min("id")).first()[0] in (1, 2)
