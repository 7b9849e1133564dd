"""Which message values count as one JSON object.  All values are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from advisor.functions.payload import decode_payload, is_plain, plain_payload, reject_reason
from advisor.operators.quota import approx_distinct_clients_daily
from tests.helpers import record, records_df

CASES = {
    '{"id":5,"client_id":7}': (5, 7, None),
    ' \n{"client_id":7,"id":5,"op":"x"} ': (5, 7, None),
    "{'id':5,'client_id':7}": (None, None, "not_json"),
    '{"id":5,"client_id":7} x': (None, None, "not_json"),
    '{"id":5,"client_id":7}{"id":6}': (None, None, "not_json"),
    '{"id":5,"client_id":7},{"id":6}': (None, None, "not_json"),
    '{"id":5,"client_id":7}]': (None, None, "not_json"),
    '[{"id":5,"client_id":7}]': (None, None, "not_json"),
    '{"id":"5","client_id":7}': (None, 7, "no_id"),
    '{"id":5.0,"client_id":7}': (None, 7, "no_id"),
    "": (None, None, "not_json"),
}


def test_only_a_single_object_is_decoded(spark):
    rows = (spark.createDataFrame([(k,) for k in CASES], "value string").withColumn("x", decode_payload(F.col("value")))
            .select("value", "x.id", "x.client_id", reject_reason(F.col("value"), F.col("x.id"))).collect())
    assert {r[0]: tuple(r[1:]) for r in rows} == CASES


def test_plain_values_are_read_as_the_json_parser_reads_them(spark):
    plain = ['{"id":5,"client_id":7}', '{"id" : 5, "client_id" : 7}', '{"id" : -5, "client_id" : 0}',
             '{"id" : 999999999999999999, "client_id" : -999999999999999999}']
    other = [*CASES.keys() - plain, None, '{"id" : 05, "client_id" : 7}', '{"id" : -0, "client_id" : 7}', '{"id" : 5, "client_id" : 7}\n',
             '{"id" : 5, "client_id" : null}', '{"id" : 5, "client_id" : 7.0}', '{"id" : 5, "client_id" : 9223372036854775808}',
             '{"id" : 5, "client_id" : 9223372036854775807}', '{"client_id" : 7, "id" : 5}', '{"id" : 5, "client_id" : 7, "id" : 6}']
    value = F.col("value").cast("binary")
    rows = (spark.createDataFrame([(v,) for v in plain + other], "value string")
            .select("value", is_plain(value).alias("plain"), plain_payload(value).alias("read"), decode_payload(value).alias("parsed")).collect())
    assert [r["value"] for r in rows if r["plain"]] == plain
    assert all(r["read"] == (r["parsed"] if r["plain"] else None) for r in rows)


def test_a_day_without_clients_counts_none(spark):
    day = 86400
    found = approx_distinct_clients_daily(records_df(spark, [
        record(1, {"id": 1, "client_id": 3}, seconds=0), record(2, {"id": 2, "client_id": None}, seconds=day)])).collect()
    assert sorted(r["est_clients"] for r in found) == [0, 1]


def test_values_with_bare_non_numbers_are_no_json(spark):
    values = ['{"id":5,"client_id":7,"z":NaN}', '{"id":5,"client_id":7,"z":-Infinity}', '{"id":5,"client_id":7,"z":"NaN"}']
    got = spark.createDataFrame([(v,) for v in values], "value string").select(decode_payload(F.col("value")).alias("p")).collect()
    assert [r["p"] and r["p"]["id"] for r in got] == [None, None, 5]
