"""Product matching: hand cases, both join strategies, counts without pairs."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from advisor.operators import matching
from advisor.operators.matching import match_products, product_eligibility, top_products, with_product_counts
from tests.helpers import products_df

PRODUCTS = [(10, 1, 0, 0.25), (11, 0, 1, 0.5), (12, 1, 1, 0.75), (13, 0, 0, 0.125), (14, None, 1, 0.25),
            (15, 1, 0, None), (16, 1, 1, float("nan"))]
REQUESTS = [(1, 1, 0, 0.5), (2, 0, 1, 0.5), (3, 1, 1, 0.75), (4, 0, 0, 0.25), (5, 1, 1, 0.0625),
            (6, None, 1, 0.5), (7, 1, 1, None)]
EXPECTED = {1: [10, 13], 2: [11, 13, 14], 3: [10, 11, 12, 14], 4: [10, 13], 5: [], 6: [11, 14], 7: []}


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, income_investment int, accumulation_investment int, "
                                       "risk_propensity double")


def pairs_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.id, []).append(r.product_id)
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture
def no_auto_broadcast(spark):
    """Small tables are joined as large ones are, unless a query asks for a broadcast itself."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_match_hand_cases_both_strategies(spark, no_auto_broadcast):
    req, prod = requests_df(spark, REQUESTS), products_df(spark, PRODUCTS)
    want = {k: v for k, v in EXPECTED.items() if v}
    assert pairs_of(match_products(req, prod, small=True)) == want
    assert pairs_of(match_products(req, prod, small=False)) == want


def test_counts_hand_cases_both_strategies(spark, no_auto_broadcast):
    req, prod = requests_df(spark, REQUESTS), products_df(spark, PRODUCTS)
    for small in (True, False):
        got = {r.id: r.n_products for r in with_product_counts(req, prod, small=small).collect()}
        assert got == {k: len(v) for k, v in EXPECTED.items()}


def test_requests_search_the_risks_of_a_large_catalogue_by_halves(spark):
    # 5,000 risks in one bucket; every seventh has a second product.
    risks = [0.5 + i * 1e-7 for i in range(5000)]
    prod = products_df(spark, [(i, 1, 0, r) for i, r in enumerate(risks + risks[::7])])
    (steps,) = matching.step_table(prod, ["income"]).filter(F.size("risks") > 0).collect()
    assert steps["risks"] == risks and steps["strides"] == [2 ** i for i in range(12, -1, -1)]
    at = [-1, 0, 1, 6, 7, 2047, 2048, 4095, 4096, 4998, 4999]
    req = requests_df(spark, [(i, 1, 1, risks[i] if i >= 0 else 0.49999999) for i in at])
    got = {r.id: r.n_products for r in with_product_counts(req, prod).collect()}
    assert got == {i: i + 1 + (i + 7) // 7 for i in at}


def test_eligibility_hand_cases(spark):
    req, prod = requests_df(spark, REQUESTS), products_df(spark, PRODUCTS)
    got = {r.product_id: r.n_requests for r in product_eligibility(req, prod).collect()}
    want = {p[0]: sum(p[0] in v for v in EXPECTED.values()) for p in PRODUCTS}
    assert got == want


def test_top_products_order(spark):
    req, prod = requests_df(spark, REQUESTS), products_df(spark, PRODUCTS)
    got = {(r.id, r.rank): r.product_id for r in top_products(match_products(req, prod), 3).collect()}
    assert got[(3, 1)] == 12 and got[(3, 2)] == 11 and got[(3, 3)] in (10, 14)
    assert got[(3, 3)] == 10  # equal risk: the smaller product id first
    assert (3, 4) not in got and (5, 1) not in got


flags = st.one_of(st.none(), st.integers(0, 2))
risk = st.one_of(st.none(), st.floats(-0.1, 1.1, allow_nan=False), st.sampled_from([0.0, 0.25, 0.5, 1.0]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(flags, flags, risk), min_size=0, max_size=25),
       st.lists(st.tuples(flags, flags, st.floats(0, 1)), min_size=1, max_size=25))
def test_counts_equal_brute_force(spark, prods, reqs):
    prod = products_df(spark, [(i, a, b, r) for i, (a, b, r) in enumerate(prods)]) if prods else \
        products_df(spark, [(0, None, None, None)])
    req = requests_df(spark, [(i, a, b, s) for i, (a, b, s) in enumerate(reqs)])

    def fits(p, q):
        _, a, b, r = p
        return r is not None and r <= q[3] and ((a is not None and a == q[1]) or (b is not None and b == q[2]))

    plist = [(i, a, b, r) for i, (a, b, r) in enumerate(prods)]
    rlist = [(i, a, b, s) for i, (a, b, s) in enumerate(reqs)]
    want = {q[0]: sum(fits(p, q) for p in plist) for q in rlist}
    for small in (True, False):
        got = {r.id: r.n_products for r in with_product_counts(req, prod, small=small).collect()}
        assert got == want
    got_e = {r.product_id: r.n_requests for r in product_eligibility(req, prod).collect()}
    assert got_e == {p[0]: sum(fits(p, q) for q in rlist) for p in plist} or not prods


def test_more_risk_never_fewer_products(spark, small_dir):
    from advisor.jobs import _scored
    from advisor.sources.tables import read_products
    scored = _scored(spark, small_dir)
    prod = read_products(spark, small_dir)
    base = with_product_counts(scored, prod).select("id", "n_products")
    more = with_product_counts(scored.withColumn("risk_propensity", F.least(F.col("risk_propensity") + 0.05,
                                                                              F.lit(1.0))), prod)
    joined = base.join(more.select("id", F.col("n_products").alias("n2")), "id")
    assert joined.filter(F.col("n2") < F.col("n_products")).count() == 0


def test_small_catalogue_is_broadcast(spark, small_dir):
    from advisor.jobs import _scored
    from advisor.sources.tables import read_products
    plan = match_products(_scored(spark, small_dir), read_products(spark, small_dir))._jdf \
        .queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(flags, flags, risk), min_size=1, max_size=30),
       st.lists(st.tuples(flags, flags, st.floats(0, 1)), min_size=1, max_size=20))
def test_top_products_equal_ranked_pairs(spark, prods, reqs):
    from advisor.operators.matching import top_fitting_products
    prod = products_df(spark, [(i, a, b, r) for i, (a, b, r) in enumerate(prods)])
    req = requests_df(spark, [(i, a, b, s) for i, (a, b, s) in enumerate(reqs)])
    want = sorted((r.id, r.rank, r.product_id) for r in top_products(match_products(req, prod), 3).collect())
    for small in (True, False):
        got = sorted((r.id, r.rank, r.product_id) for r in top_fitting_products(req, prod, 3, small=small).collect())
        assert got == want


def test_served_by_asset_class_hand_cases(spark):
    from advisor.operators.matching import served_by_asset_class
    prod = spark.createDataFrame(
        [(1, "bond", "EUR", 1, 0, 0.25), (2, "bond", "EUR", 0, 1, 0.5), (3, "fund", "USD", 1, 1, 0.75),
         (4, None, "EUR", 0, 0, 0.125), (5, "fund", "USD", None, 1, 0.25), (6, "cash", "GBP", 1, 1, None)],
        "product_id bigint, asset_class string, currency string, income int, accumulation int, risk double")
    req = requests_df(spark, [(1, 1, 0, 0.5), (2, 0, 1, 0.5), (3, 1, 1, 0.1), (4, 0, 0, 0.2)])
    got = {(r.asset_class, r.currency): r.n_requests_served for r in served_by_asset_class(req, prod).collect()}
    # bond/EUR serves requests 1 and 2; fund/USD only request 2 (product 5 on its accumulation flag);
    # the group without an asset class serves 1, 2 and 4 (0 = 0 matches); a NULL risk serves nobody.
    assert got == {("bond", "EUR"): 2, ("fund", "USD"): 1, (None, "EUR"): 3, ("cash", "GBP"): 0}


def test_large_catalogues_are_matched_in_cells_of_bounded_size(spark):
    rng = random.Random(3)
    risks = [0.5] * 400 + [rng.gauss(0.52, 0.001) for _ in range(300)] + [rng.random() for _ in range(100)] + [None, math.nan]
    flag = lambda: rng.choice([0, 1, None])
    products = [(i, flag(), flag(), r) for i, r in enumerate(risks)]
    scores = [0.5] * 20 + [rng.gauss(0.52, 0.002) for _ in range(60)] + [0.0, 1.0, None, math.nan]
    requests = [(i, flag(), flag(), s) for i, s in enumerate(scores)]
    table = spark.createDataFrame(requests, "id long, income_investment int, accumulation_investment int, s double")
    catalogue = products_df(spark, products)
    cuts, first = matching.risk_cells(matching.fitting_catalogue(catalogue), 20)
    assert len(cuts) >= 10 and first[-1] >= 40
    got = matching.match_in_cells(table, catalogue, "s", ["id"], per_cell=20, requests_per_cell=10).collect()
    equal = lambda a, b: a is not None and a == b
    want = [(i, p, risk) for i, inc, acc, s in requests for p, p_inc, p_acc, risk in products
            if None not in (s, risk) and risk <= s and (equal(inc, p_inc) or equal(acc, p_acc))]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 1000
    none = matching.match_in_cells(table, catalogue.limit(0), "s", ["id"])
    assert none.collect() == []


def test_pairs_are_unpacked_from_blocks_and_dealt_to_many_tasks(spark, monkeypatch):
    rng = random.Random(8)
    flag = lambda: rng.choice([0, 1, 2, None])
    products = [(i, flag(), flag(), rng.choice([0.5, rng.uniform(-0.1, 1.1), None, math.nan])) for i in range(900)]
    requests = [(i, flag(), flag(), rng.choice([0.5, rng.random(), None, math.nan])) for i in range(60)]
    catalogue, asked = products_df(spark, products), requests_df(spark, requests).coalesce(1)
    blocks = matching.product_blocks(catalogue, 20).collect()
    usable = [p for p in products if p[3] is not None and not math.isnan(p[3])]
    assert sum(len(b["_ids"]) for b in blocks) == sum(f is not None for p in usable for f in p[1:3])
    assert max(len(b["_ids"]) for b in blocks) == 20
    assert all(b["_low"] == b["_risks"][0] and b["_risks"] == sorted(b["_risks"]) for b in blocks)
    monkeypatch.setattr(matching, "PAIRS_PER_TASK", 1000)
    pairs = match_products(asked, catalogue)
    assert pairs.rdd.getNumPartitions() >= 4
    equal = lambda a, b: a is not None and a == b
    want = [(i, p, risk) for i, inc, acc, s in requests if s is not None and not math.isnan(s)
            for p, p_inc, p_acc, risk in usable if risk <= s and (equal(inc, p_inc) or equal(acc, p_acc))]
    assert sorted(map(tuple, pairs.collect())) == sorted(want) and len(want) > 1000


def test_pairs_of_a_block_of_products_follow_each_other(spark):
    size = matching.PAIR_BLOCK
    products = products_df(spark, [(i, 1, None, i / (3 * size)) for i in range(3 * size)])
    requests = requests_df(spark, [(i, 1, 1, 1.0) for i in range(40)])
    pairs = match_products(requests, products).collect()
    blocks = [p.product_id // size for p in pairs]
    assert blocks == sorted(blocks)
    assert sorted((p.id, p.product_id) for p in pairs) == [(i, p) for i in range(40) for p in range(3 * size)]
