"""Matching scored requests to catalogue products.

A product fits a request when it serves one of the request's goals and its
risk is not above the request's score::

    (p.income = r.income_investment OR p.accumulation = r.accumulation_investment)
    AND p.risk <= r.score

Flags match by equality (0 = 0 is a match); a comparison with NULL is false,
so a product with NULL or NaN risk never fits and one with a single NULL
flag can still fit on the other.  A product matching both flags counts once.

Counting without pairs
----------------------
The pair list grows with requests x products, so counts are computed
without it.  By inclusion-exclusion, the fitting products of a request are

    #{income flag equal, risk <= s} + #{accumulation flag equal, risk <= s}
      - #{both flags equal, risk <= s}

and each term is a range count within one key.  The catalogue is folded into
a small *step table* per key: risk is cut into ``RISK_BUCKETS`` equal-width
buckets; each (key, bucket) row holds the number of products in earlier
buckets, the sorted risks inside the bucket and the number of its products up
to each of them.  A request joins its (key, bucket) row by equality and adds
to the prefix the products up to its score, which a binary search finds, so
that its cost hardly grows with the catalogue.  The step table is broadcast when a row count check
shows it is small; otherwise it is an ordinary shuffle join, which AQE
splits when one bucket is hot.

Pairs are produced by joining requests to blocks of products that share a flag
and lie next to each other in risk, and unpacking the blocks, or for very large
catalogues by an equi-join on cells that hold equally many products.  The
best products per request and the per-group reports work from per-key sorted
risks and counts and never list pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.operators.scoring import SCORED_SQL_CTE

RISK_BUCKETS = 1024
PAIR_BLOCK = 256
PAIRS_PER_TASK = 50_000_000
MOST_CUTS = 1024
BROADCAST_MAX_ROWS = 2_000_000

# (product key columns, request key columns, sign) of the inclusion-exclusion terms.
FAMILIES = {
    "inc": (["income"], ["income_investment"], 1),
    "acc": (["accumulation"], ["accumulation_investment"], 1),
    "both": (["income", "accumulation"], ["income_investment", "accumulation_investment"], -1),
}


def fitting_catalogue(products: DataFrame) -> DataFrame:
    """Products that can fit anything: risk present and not NaN."""
    return products.filter(F.col("risk").isNotNull() & ~F.isnan("risk"))


def risk_bucket(x, buckets: int) -> F.Column:
    """Monotone bucket of a risk or score: [0, 1] cut into ``buckets`` equal parts, clamped."""
    clamped = F.least(F.greatest(x.cast("double"), F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(clamped * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")


def _usable_score(score) -> F.Column:
    return score.isNotNull() & ~F.isnan(score)


def step_table(products: DataFrame, keys: list[str], buckets: int = RISK_BUCKETS) -> DataFrame:
    """Per (key, bucket): products and distinct risks in earlier buckets, and the steps inside.

    Steps are the sorted distinct ``risks``, the products of the bucket up to
    each of them (``totals``), and the ``strides`` of a binary search.
    """
    cat = fitting_catalogue(products)
    for k in keys:
        cat = cat.filter(F.col(k).isNotNull())
    per_risk = cat.groupBy(*keys, "risk").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*keys, "_b").orderBy("risk").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (per_risk.withColumn("_b", risk_bucket(F.col("risk"), buckets))
                  .withColumn("total", F.sum("n").over(upto))
                  .groupBy(*keys, "_b")
                  .agg(F.array_sort(F.collect_list(F.struct("risk", "total"))).alias("steps"),
                       F.sum("n").alias("_bn"), F.count(F.lit(1)).alias("_bd")))
    # Powers of two from the largest that the number of steps holds down to 1.
    strides = F.transform(F.sequence(F.length(F.bin(F.coalesce("_bd", F.lit(0)))) - 1, F.lit(0), F.lit(-1)), lambda i: F.pow(F.lit(2), i).cast("int"))
    dense = (per_risk.select(*keys).distinct()
             .withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return (dense.join(per_bucket, [*keys, "_b"], "left")
            .withColumn("prefix_n", F.coalesce(F.sum("_bn").over(w), F.lit(0)).cast("long"))
            .withColumn("prefix_d", F.coalesce(F.sum("_bd").over(w), F.lit(0)).cast("long"))
            .select(*keys, "_b", "prefix_n", "prefix_d", F.col("steps.risk").alias("risks"), F.col("steps.total").alias("totals"),
                    strides.alias("strides")))


def _steps_upto(x, risks, strides) -> F.Column:
    """The number of sorted ``risks`` at or below ``x``, by binary search."""
    return F.aggregate(strides, F.lit(0), lambda at, stride: F.when(F.get(risks, at + stride - 1) <= x, at + stride).otherwise(at))


def catalogue_is_small(products: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Size check that guards every broadcast of catalogue-derived tables."""
    return fitting_catalogue(products).select("risk").limit(max_rows + 1).count() <= max_rows


def step_tables_are_small(products: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                          buckets: int = RISK_BUCKETS) -> bool:
    """Size check for the step tables: products, and (flag pair x bucket) rows, under ``max_rows``.

    The step tables hold one row per bucket of every flag combination, so
    the number of distinct flag pairs bounds their size as much as the
    number of products does.
    """
    max_keys = max(1, max_rows // buckets)
    pairs = (fitting_catalogue(products).select("income", "accumulation").distinct()
             .limit(max_keys + 1).count())
    return pairs <= max_keys and catalogue_is_small(products, max_rows)


def _with_family_counts(requests: DataFrame, products: DataFrame, score: str, small: bool,
                        buckets: int = RISK_BUCKETS) -> DataFrame:
    """Add, per family f, ``_n_f`` (fitting products) and ``_d_f`` (distinct fitting risks)."""
    out = requests.withColumn("_rb", risk_bucket(F.col(score), buckets))
    s = F.col(score)
    for name, (pkeys, rkeys, _) in FAMILIES.items():
        tbl = step_table(products, pkeys, buckets)
        renamed = tbl.select(*[F.col(p).alias(f"_{name}_{p}") for p in pkeys], F.col("_b").alias(f"_{name}_b"),
                             F.col("prefix_n").alias(f"_{name}_pn"), F.col("prefix_d").alias(f"_{name}_pd"),
                             *[F.col(c).alias(f"_{name}_{c}") for c in ("risks", "totals", "strides")])
        if small:
            renamed = F.broadcast(renamed)
        cond = [F.col("_rb") == F.col(f"_{name}_b")] + [F.col(r) == F.col(f"_{name}_{p}") for p, r in zip(pkeys, rkeys)]
        out = out.join(renamed, cond, "left")
        below = _steps_upto(s, F.col(f"_{name}_risks"), F.col(f"_{name}_strides"))
        n_f = F.col(f"_{name}_pn") + F.coalesce(F.get(F.col(f"_{name}_totals"), below - 1), F.lit(0))
        d_f = F.col(f"_{name}_pd") + below
        ok = _usable_score(s) & F.col(f"_{name}_b").isNotNull()
        out = (out.withColumn(f"_n_{name}", F.when(ok, n_f).otherwise(F.lit(0)).cast("long"))
                  .withColumn(f"_d_{name}", F.when(ok, d_f).otherwise(F.lit(0)).cast("long"))
                  .drop(*[f"_{name}_{p}" for p in pkeys], f"_{name}_b", f"_{name}_pn", f"_{name}_pd",
                        f"_{name}_risks", f"_{name}_totals", f"_{name}_strides"))
    return out.drop("_rb")


def with_product_counts(requests: DataFrame, products: DataFrame, score: str = "risk_propensity",
                        small: bool | None = None, output: str = "n_products") -> DataFrame:
    """Add the number of fitting products to every request row (0 included)."""
    if small is None:
        small = step_tables_are_small(products)
    counted = _with_family_counts(requests, products, score, small)
    total = sum(F.col(f"_n_{name}") * F.lit(sign) for name, (_, _, sign) in FAMILIES.items())
    return counted.withColumn(output, total.cast("long")).drop(
        *[f"_n_{n}" for n in FAMILIES], *[f"_d_{n}" for n in FAMILIES])


def count_matches(requests: DataFrame, products: DataFrame, score: str = "risk_propensity") -> DataFrame:
    return with_product_counts(requests, products, score).select("id", "n_products")


def product_eligibility(requests: DataFrame, products: DataFrame, score: str = "risk_propensity",
                        small: bool | None = None) -> DataFrame:
    """For every catalogue product, the number of requests it fits (0 included).

    A request with d distinct fitting risks in a key fits exactly the
    products of that key whose risk ranks <= d.  Requests are therefore
    aggregated to (key, d) counts (a small, partially aggregated table) and
    every product sums the counts of ranks at or above its own.
    """
    if small is None:
        small = step_tables_are_small(products)
    counted = _with_family_counts(requests, products, score, small)
    # One pass over the requests: every request adds one (family, key, rank) row per family.
    rows = F.array(*[
        F.struct(F.lit(name).alias("f"), F.col(rkeys[0]).cast("int").alias("k1"),
                 (F.col(rkeys[1]) if len(rkeys) > 1 else F.lit(None)).cast("int").alias("k2"),
                 F.col(f"_d_{name}").alias("rank"))
        for name, (pkeys, rkeys, _) in FAMILIES.items()])
    ranks = (counted.select(F.explode(rows).alias("x")).filter(F.col("x.rank") > 0)
             .groupBy("x.f", "x.k1", "x.k2", "x.rank").agg(F.count(F.lit(1)).alias("_cnt")))
    cat = fitting_catalogue(products)
    result = products.select("product_id")
    terms = []
    for name, (pkeys, rkeys, sign) in FAMILIES.items():
        per_key = ranks.filter(F.col("f") == name).select(
            *[F.col(k).alias(p) for k, p in zip(["k1", "k2"], pkeys)], F.col("rank").alias("_rank"), "_cnt")
        ranked = cat
        for p in pkeys:
            ranked = ranked.filter(F.col(p).isNotNull())
        distinct_risks = (ranked.select(*pkeys, "risk").distinct()
                          .withColumn("_rank", F.dense_rank().over(Window.partitionBy(*pkeys).orderBy("risk")).cast("long")))
        suffix = Window.partitionBy(*pkeys).orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
        at_rank = (distinct_risks.join(per_key, [*pkeys, "_rank"], "left")
                   .withColumn(f"_s_{name}", F.coalesce(F.sum("_cnt").over(suffix), F.lit(0)))
                   .select(*pkeys, "risk", f"_s_{name}"))
        per_product = ranked.join(at_rank, [*pkeys, "risk"], "inner").select("product_id", f"_s_{name}")
        result = result.join(per_product, "product_id", "left")
        terms.append(F.coalesce(F.col(f"_s_{name}"), F.lit(0)) * F.lit(sign))
    return result.select("product_id", sum(terms).cast("long").alias("n_requests"))


def product_blocks(products: DataFrame, per_block: int = PAIR_BLOCK) -> DataFrame:
    """Usable products in blocks of ``per_block`` with equal flags and neighbouring risks, for both flag families.

    Family 0 is keyed by the income flag, family 1 by the accumulation flag.
    A block has its key, its products' income flag, its number among those with
    both, its lowest risk and the products' ids and risks in two arrays.
    """
    cat = fitting_catalogue(products).select("product_id", "income", "risk", _flag_probes(F.col("income"), F.col("accumulation")).alias("_f"))
    in_order = Window.partitionBy("_pkey", "income").orderBy("risk", "product_id")
    return (cat.filter(F.col("_f.flag").isNotNull())
            .select("product_id", "income", "risk", _pair_key(F.col("_f")).alias("_pkey"))
            .withColumn("_block", F.floor((F.row_number().over(in_order) - 1) / per_block))
            .groupBy("_pkey", F.col("income").alias("_p_inc"), "_block")
            .agg(F.min("risk").alias("_low"), F.array_sort(F.collect_list(F.struct("risk", "product_id"))).alias("_items"))
            .select("_pkey", "_p_inc", "_block", "_low", F.col("_items.product_id").alias("_ids"), F.col("_items.risk").alias("_risks")))


def _pair_key(probe) -> F.Column:
    """(family, flag) packed into one bigint, so the join uses a long-keyed hash table."""
    return probe["flag"].cast("long") * 2 + probe["fam"]


def _flag_probes(income, accumulation) -> F.Column:
    """Both flags of a row as (fam, flag): family 0 for the income flag, 1 for the accumulation flag."""
    return F.explode(F.array(F.struct(F.lit(0).alias("fam"), income.alias("flag")),
                             F.struct(F.lit(1).alias("fam"), accumulation.alias("flag"))))


def risk_cells(catalogue: DataFrame, per_cell: int) -> tuple[list[float], list[int]]:
    """Cuts of risk into cells of about ``per_cell`` products, however the risks are clustered.

    Returns the cuts and, for each stretch between them, its first cell, with
    the number of all cells at the end.  A stretch that one risk value fills
    has several cells.  There are ``MOST_CUTS`` cuts at most.
    """
    n = catalogue.count()
    wanted = min(math.ceil(n / per_cell), MOST_CUTS)
    shares = [i / wanted for i in range(1, wanted)]
    cuts = sorted(set(catalogue.approxQuantile("risk", shares, 0.25 / wanted))) if shares else []
    sizes = dict(catalogue.groupBy(_stretch(F.col("risk"), cuts).alias("b")).count().collect())
    first = [0]
    for b in range(len(cuts) + 1):
        first.append(first[-1] + max(1, math.ceil(sizes.get(b, 0) / per_cell)))
    return cuts, first


def _stretch(x, cuts: list[float]) -> F.Column:
    """The number of cuts at or below ``x``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut <= x))


def match_in_cells(requests: DataFrame, products: DataFrame, score: str, carry: list[str],
                   per_cell: int = 4096, requests_per_cell: int = 65536) -> DataFrame:
    """Every fitting pair, for catalogues of any size: an equi-join on cells of bounded size.

    Each product lies in one cell of about ``per_cell`` products of similar
    risk.  A request looks into every cell up to that of its own score, and
    requests are dealt to groups of about ``requests_per_cell``, so no key
    joins more than the product of both.  Products are copied once for each
    group and requests once for each cell; either is little beside the pairs.
    """
    catalogue = fitting_catalogue(products).select("product_id", "income", "accumulation", F.col("risk").alias("product_risk"))
    cuts, first = risk_cells(catalogue.withColumnRenamed("product_risk", "risk"), per_cell)
    starts = F.array(*map(F.lit, first))
    groups = max(1, math.ceil(requests.count() / requests_per_cell))
    b = _stretch(F.col("product_risk"), cuts)
    start, end = F.element_at(starts, b + 1), F.element_at(starts, b + 2)
    offered = (catalogue.select("product_id", "product_risk", F.col("income").alias("_p_inc"),
                                (start + F.pmod(F.xxhash64("product_id"), end - start)).cast("int").alias("_cell"),
                                _flag_probes(F.col("income"), F.col("accumulation")).alias("_f"))
               .withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    last = F.element_at(starts, _stretch(F.col("_s"), cuts) + 2) - 1
    asked = (requests.select(*carry, F.col("income_investment").alias("_r_inc"), F.col("accumulation_investment").alias("_r_acc"),
                             F.col(score).alias("_s")).filter(_usable_score(F.col("_s")))
             .select(*carry, "_r_inc", "_s", F.pmod(F.xxhash64(*carry), F.lit(groups)).cast("int").alias("_asks"),
                     last.alias("_last"), _flag_probes(F.col("_r_inc"), F.col("_r_acc")).alias("_q"))
             .withColumn("_upto", F.explode(F.sequence(F.lit(0), F.col("_last")))))
    same = ((F.col("_q.fam") == F.col("_f.fam")) & (F.col("_q.flag") == F.col("_f.flag"))
            & (F.col("_upto") == F.col("_cell")) & (F.col("_asks") == F.col("_group")))
    first_probe_only = (F.col("_f.fam") == 0) | ~F.coalesce(F.col("_p_inc") == F.col("_r_inc"), F.lit(False))
    return (asked.join(offered, same & (F.col("product_risk") <= F.col("_s")) & first_probe_only)
            .select(*carry, "product_id", "product_risk"))


def match_products(requests: DataFrame, products: DataFrame, score: str = "risk_propensity",
                   carry: list[str] | None = None, small: bool | None = None) -> DataFrame:
    """Every fitting (request, product) pair: ``carry`` request columns, product_id, product_risk.

    The OR of two flag equalities becomes one equi-join on (family, flag):
    every request probes once with its income flag and once with its
    accumulation flag, and the accumulation probe skips products that the
    income probe already found.  What it meets are blocks of products in order
    of risk, so that a pair costs no more than unpacking it; only the last
    block of a request holds products above its score.  The blocks are
    broadcast when the size check passes, and the requests are dealt to as
    many tasks as the number of pairs asks for; larger catalogues are matched
    in cells.

    A task finds the blocks of all its requests first and unpacks them block by
    block.  The same few products then follow each other for many requests,
    which columnar files store in a fraction of the space.
    """
    carry = ["id"] if carry is None else carry
    if small is None:
        small = catalogue_is_small(products, BROADCAST_MAX_ROWS // 2)
    if not small:
        return match_in_cells(requests, products, score, carry)
    asked = requests.select(*carry, F.col("income_investment").alias("_r_inc"), F.col("accumulation_investment").alias("_r_acc"),
                            F.col(score).alias("_s")).filter(_usable_score(F.col("_s")))
    tasks = math.ceil(asked.count() * fitting_catalogue(products).count() / PAIRS_PER_TASK)
    probes = (asked.repartition(max(1, tasks))
              .select(*carry, "_r_inc", "_s", _flag_probes(F.col("_r_inc"), F.col("_r_acc")).alias("_q"))
              .select(*carry, "_r_inc", "_s", F.col("_q.fam").alias("_fam"), _pair_key(F.col("_q")).alias("_qkey")))
    first_probe_only = (F.col("_fam") == 0) | ~F.coalesce(F.col("_p_inc") == F.col("_r_inc"), F.lit(False))
    blocks = product_blocks(products)
    found = probes.join(F.broadcast(blocks.select("_pkey", "_p_inc", "_block", "_low")),
                        (F.col("_qkey") == F.col("_pkey")) & (F.col("_low") <= F.col("_s")) & first_probe_only)
    # The optimizer drops a sort right below a join; exploding one element between them keeps it.
    in_order = (found.select(*carry, "_s", "_pkey", "_p_inc", "_block").sortWithinPartitions("_block", "_pkey", "_p_inc")
                .select(*carry, "_s", F.explode(F.array(F.struct("_pkey", "_p_inc", "_block"))).alias("_of")))
    met = in_order.join(F.broadcast(blocks), (F.col("_of._pkey") == F.col("_pkey")) & (F.col("_of._block") == F.col("_block"))
                        & F.col("_of._p_inc").eqNullSafe(F.col("_p_inc")))
    return (met.select(*carry, "_s", "_risks", F.posexplode("_ids").alias("_at", "product_id"))
            .select(*carry, "_s", "product_id", F.get("_risks", F.col("_at")).alias("product_risk"))
            .filter(F.col("product_risk") <= F.col("_s")).select(*carry, "product_id", "product_risk"))


def _top_table(products: DataFrame, keys: list[str], k: int, buckets: int = RISK_BUCKETS) -> DataFrame:
    """Per (key, bucket): the bucket's candidate steps and the top ``k`` of the earlier buckets.

    Items are struct(risk, -product_id): sorted descending they run from the
    highest risk, smaller product id first.  At most ``k`` products per
    (key, risk) are kept, so a risk value shared by many products stays
    small.  Buckets are risk ordered, so the best ``k`` below a non-empty
    bucket lie in the ``k`` non-empty buckets before it; a request in an
    empty bucket uses the nearest non-empty bucket below it.
    """
    cat = fitting_catalogue(products)
    for key in keys:
        cat = cat.filter(F.col(key).isNotNull())
    per_risk = (cat.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "risk").orderBy("product_id")))
                .filter(F.col("_rn") <= k))
    item = F.struct(F.col("risk").alias("risk"), (-F.col("product_id")).alias("neg_id"))
    own = (per_risk.withColumn("_b", risk_bucket(F.col("risk"), buckets))
           .groupBy(*keys, "_b").agg(F.sort_array(F.collect_list(item), asc=False).alias("own")))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(-k, -1)
    sparse = (own.withColumn("_top", F.slice("own", 1, k))
              .withColumn("carry", F.slice(F.sort_array(F.flatten(F.collect_list("_top").over(earlier)), asc=False),
                                           1, k))
              .select(*keys, F.col("_b").alias("_nb"), "own", "carry"))
    dense = (sparse.select(*keys).distinct()
             .withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    marks = dense.join(sparse.select(*keys, F.col("_nb").alias("_b"), F.lit(True).alias("_has")), [*keys, "_b"], "left")
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    nearest = marks.withColumn("_nb", F.max(F.when(F.col("_has"), F.col("_b"))).over(upto)).filter(F.col("_nb").isNotNull())
    return nearest.join(sparse, [*keys, "_nb"], "inner").select(*keys, "_b", "own", "carry")


def top_fitting_products(requests: DataFrame, products: DataFrame, k: int = 3, score: str = "risk_propensity",
                         small: bool | None = None) -> DataFrame:
    """Per request, the ``k`` fitting products with the highest risk (ties: smaller product id).

    Computed without listing all pairs: each flag family contributes the
    fitting steps of the request's bucket plus the carried best of earlier
    buckets; the union is de-duplicated (a product can fit on both flags)
    and cut to ``k``.
    """
    if small is None:
        small = step_tables_are_small(products)
    s = F.col(score)
    out = requests.select("id", "income_investment", "accumulation_investment", s.alias("_s")) \
        .withColumn("_rb", risk_bucket(F.col("_s"), RISK_BUCKETS))
    cands = []
    for name, (pkeys, rkeys) in {"inc": (["income"], ["income_investment"]),
                                 "acc": (["accumulation"], ["accumulation_investment"])}.items():
        tbl = _top_table(products, pkeys, k).select(
            F.col(pkeys[0]).alias(f"_{name}_k"), F.col("_b").alias(f"_{name}_b"),
            F.col("own").alias(f"_{name}_own"), F.col("carry").alias(f"_{name}_carry"))
        if small:
            tbl = F.broadcast(tbl)
        out = out.join(tbl, (F.col(rkeys[0]) == F.col(f"_{name}_k")) & (F.col("_rb") == F.col(f"_{name}_b")), "left")
        fit_own = F.filter(F.coalesce(F.col(f"_{name}_own"), F.array()), lambda x: x["risk"] <= F.col("_s"))
        cands.append(F.concat(fit_own, F.coalesce(F.col(f"_{name}_carry"), F.array())))
    best = F.when(_usable_score(F.col("_s")),
                  F.slice(F.sort_array(F.array_distinct(F.concat(*cands)), asc=False), 1, k))
    return (out.select("id", F.posexplode(best).alias("pos", "p"))
            .select("id", (F.col("pos") + 1).cast("int").alias("rank"), (-F.col("p.neg_id")).alias("product_id"),
                    F.col("p.risk").alias("product_risk")))


def top_products(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Per request, the ``k`` fitting products with the highest risk (ties: smaller product id)."""
    w = Window.partitionBy("id").orderBy(F.col("product_risk").desc(), F.col("product_id").asc())
    return (pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("id", F.col("rank").cast("int").alias("rank"), "product_id", "product_risk"))


def asset_class_reach(requests: DataFrame, products: DataFrame, score: str = "risk_propensity") -> DataFrame:
    """Per (asset_class, currency): products, how many request fits they make in total, and dead products.

    Built on ``product_eligibility``, so no request x product pairs are
    listed: ``total_fits`` is the number of (request, product) pairs of the
    group that fit, and ``mean_fits`` its average per product.
    """
    counts = product_eligibility(requests, products, score)
    usable = F.col("risk").isNotNull() & ~F.isnan("risk")
    return (products.join(counts, "product_id", "left")
            .groupBy("asset_class", "currency")
            .agg(F.count(F.lit(1)).alias("n_products"), F.count(F.when(usable, 1)).alias("n_usable"),
                 F.sum("n_requests").cast("long").alias("total_fits"), F.avg("n_requests").alias("mean_fits"),
                 F.count(F.when(F.col("n_requests") == 0, 1)).alias("n_never_matched")))


def served_by_asset_class(requests: DataFrame, products: DataFrame, score: str = "risk_propensity",
                          group: tuple[str, str] = ("asset_class", "currency")) -> DataFrame:
    """Per (asset_class, currency): how many requests have at least one fitting product of that group.

    A request with flags (i, a) and score s is served by a group exactly when
    s >= t, where t is the smaller of the group's lowest usable risk among
    products with income flag i and among products with accumulation flag a.
    The thresholds form a small table per flag pair; each request finds how
    many of its pair's thresholds it reaches (one broadcast lookup), requests
    are counted per (pair, reached), and suffix sums over those counts give
    every group's total.  No request x product or request x group rows are
    built.
    """
    g1, g2 = group
    cat = fitting_catalogue(products)
    req = requests.select(F.col("income_investment").alias("_ii"), F.col("accumulation_investment").alias("_ai"),
                          F.col(score).alias("_s")).filter(_usable_score(F.col("_s")))
    pairs = req.select("_ii", "_ai").distinct()
    low_inc = (cat.filter(F.col("income").isNotNull()).groupBy(g1, g2, "income").agg(F.min("risk").alias("_m")))
    low_acc = (cat.filter(F.col("accumulation").isNotNull()).groupBy(g1, g2, "accumulation")
               .agg(F.min("risk").alias("_m")))
    thresholds = (pairs.join(low_inc, F.col("_ii") == F.col("income")).select("_ii", "_ai", g1, g2, "_m")
                  .unionByName(pairs.join(low_acc, F.col("_ai") == F.col("accumulation"))
                               .select("_ii", "_ai", g1, g2, "_m"))
                  .groupBy("_ii", "_ai", g1, g2).agg(F.min("_m").alias("_t")))
    ladders = thresholds.groupBy("_ii", "_ai").agg(F.array_sort(F.collect_set("_t")).alias("_ladder"))
    reached = (req.join(F.broadcast(ladders) if catalogue_is_small(products) else ladders, ["_ii", "_ai"], "inner")
               .select("_ii", "_ai", F.size(F.filter("_ladder", lambda x: x <= F.col("_s"))).alias("_rank"))
               .groupBy("_ii", "_ai", "_rank").agg(F.count(F.lit(1)).alias("_cnt")))
    dense = ladders.select("_ii", "_ai", F.explode(F.sequence(F.lit(1), F.size("_ladder"))).alias("_rank"))
    suffix = Window.partitionBy("_ii", "_ai").orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_least = (dense.join(reached, ["_ii", "_ai", "_rank"], "left")
                .withColumn("_served", F.coalesce(F.sum("_cnt").over(suffix), F.lit(0))))
    t_rank = (thresholds.join(ladders, ["_ii", "_ai"])
              .select("_ii", "_ai", g1, g2, (F.array_position("_ladder", F.col("_t"))).alias("_rank")))
    served = (t_rank.join(at_least.select("_ii", "_ai", "_rank", "_served"), ["_ii", "_ai", "_rank"], "inner")
              .groupBy(g1, g2).agg(F.sum("_served").cast("long").alias("n_served")))
    groups = products.select(g1, g2).distinct()
    served = served.select(F.col(g1).alias("_g1"), F.col(g2).alias("_g2"), "n_served")
    total = req.count()
    same_group = F.col(g1).eqNullSafe(F.col("_g1")) & F.col(g2).eqNullSafe(F.col("_g2"))
    return (groups.join(served, same_group, "left")
            .select(g1, g2, F.coalesce(F.col("n_served"), F.lit(0)).cast("long").alias("n_requests_served"),
                    (F.coalesce(F.col("n_served"), F.lit(0)) / F.lit(float(total)) if total else F.lit(None))
                    .cast("double").alias("share_served")))


def catalogue_validation(products: DataFrame) -> DataFrame:
    """Catalogue rows that cannot take part in matching as intended, with the first problem."""
    inc, acc, risk = F.col("income"), F.col("accumulation"), F.col("risk")
    reason = (F.when(inc.isNull() | acc.isNull(), F.lit("missing_flag"))
              .when(~inc.isin(0, 1) | ~acc.isin(0, 1), F.lit("bad_flag"))
              .when(risk.isNull() | F.isnan(risk), F.lit("missing_risk"))
              .when((risk < 0) | (risk > 1), F.lit("risk_out_of_range")))
    return products.select("product_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def products_never_matched(requests: DataFrame, products: DataFrame, score: str = "risk_propensity") -> DataFrame:
    """Products that fit no request at all (NULL or NaN risk always listed)."""
    counts = product_eligibility(requests, products, score)
    zero = counts.filter(F.col("n_requests") == 0).select("product_id")
    return (products.join(zero, "product_id", "left_semi")
            .select("product_id", "product_name", "income", "accumulation", "risk"))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

FITS_SQL = """(p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
      AND p.risk <= s.risk_propensity AND NOT isnan(p.risk)"""

MATCH_PRODUCTS_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT s.id, p.product_id, p.risk AS product_risk FROM scored s JOIN products p ON {FITS_SQL}"""

COUNT_MATCHES_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT s.id, count(p.product_id) AS n_products FROM scored s LEFT JOIN products p ON {FITS_SQL} GROUP BY s.id"""

PRODUCT_ELIGIBILITY_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT p.product_id, count(s.id) AS n_requests FROM products p LEFT JOIN scored s ON {FITS_SQL}
GROUP BY p.product_id"""

PRODUCTS_NEVER_MATCHED_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT product_id, product_name, income, accumulation, risk FROM products p
WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE {FITS_SQL})"""

TOP_PRODUCTS_PER_REQUEST_SQL = f"""WITH {SCORED_SQL_CTE},
m AS (SELECT s.id, p.product_id, p.risk AS product_risk,
             row_number() OVER (PARTITION BY s.id ORDER BY p.risk DESC, p.product_id) AS rank
      FROM scored s JOIN products p ON {FITS_SQL})
SELECT id, CAST(rank AS INTEGER) AS rank, product_id, product_risk FROM m WHERE rank <= 3"""

ASSET_CLASS_REACH_SQL = f"""WITH {SCORED_SQL_CTE},
e AS (SELECT p.product_id, count(s.id) AS n_requests FROM products p LEFT JOIN scored s ON {FITS_SQL}
      GROUP BY p.product_id)
SELECT p.asset_class, p.currency, count(*) AS n_products,
       count(*) FILTER (WHERE p.risk IS NOT NULL AND NOT isnan(p.risk)) AS n_usable,
       CAST(sum(e.n_requests) AS BIGINT) AS total_fits, avg(e.n_requests) AS mean_fits,
       count(*) FILTER (WHERE e.n_requests = 0) AS n_never_matched
FROM products p JOIN e ON p.product_id = e.product_id
GROUP BY p.asset_class, p.currency"""

SERVED_BY_ASSET_CLASS_SQL = f"""WITH {SCORED_SQL_CTE},
g AS (SELECT DISTINCT asset_class, currency FROM products),
s AS (SELECT g.asset_class, g.currency, count(*) AS n FROM g JOIN scored s ON EXISTS (
        SELECT 1 FROM products p WHERE p.asset_class IS NOT DISTINCT FROM g.asset_class
          AND p.currency IS NOT DISTINCT FROM g.currency AND {FITS_SQL})
      GROUP BY g.asset_class, g.currency)
SELECT g.asset_class, g.currency, coalesce(s.n, 0) AS n_requests_served,
       coalesce(s.n, 0) / (SELECT count(*) FROM scored) AS share_served
FROM g LEFT JOIN s ON g.asset_class IS NOT DISTINCT FROM s.asset_class
                  AND g.currency IS NOT DISTINCT FROM s.currency"""

CATALOGUE_VALIDATION_SQL = """
SELECT product_id, reason FROM (
  SELECT product_id,
         CASE WHEN income IS NULL OR accumulation IS NULL THEN 'missing_flag'
              WHEN income NOT IN (0, 1) OR accumulation NOT IN (0, 1) THEN 'bad_flag'
              WHEN risk IS NULL OR isnan(risk) THEN 'missing_risk'
              WHEN risk < 0 OR risk > 1 THEN 'risk_out_of_range' END AS reason
  FROM products) WHERE reason IS NOT NULL"""
