"""Scoring requests.

``score_requests`` evaluates a dense network as column expressions (no
Python on the executors).  ``score_batched`` runs any model the caller can
load in Python through ``predict_batch_udf``: Arrow batches, and the model
is loaded once per Python worker and reused across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisor.config import FEATURE_SLOTS, LAMBDA_INCOME, LAMBDA_WEALTH
from advisor.functions.features import valid_requests, with_features
from advisor.functions.network import Network, apply_network, stand_in_network


def featurize(needs: DataFrame, lambda_income: float = LAMBDA_INCOME,
              lambda_wealth: float = LAMBDA_WEALTH) -> DataFrame:
    """Valid requests with the derived inputs income_bc, wealth_bc and a fresh financial_status."""
    return with_features(valid_requests(needs), lambda_income, lambda_wealth)


def score_requests(needs: DataFrame, net: Network | None = None, keep: list[str] | None = None,
                   output: str = "risk_propensity") -> DataFrame:
    """Score every valid request; ``keep`` columns (of the featurized rows) are carried through.

    Stored risk_propensity and financial_status are ignored: the returned
    ``financial_status`` (if kept) is the freshly derived one.
    """
    net = net or stand_in_network()
    feats = featurize(needs, net.lambda_income, net.lambda_wealth)
    if keep is None:
        keep = ["id"]
    keep = [c for c in keep if c != output]
    inputs = [c for c in net.inputs if c not in keep]
    scored = apply_network(feats.select(*keep, *inputs), net, output=output, keep=keep)
    return scored


def assemble_features(needs: DataFrame) -> DataFrame:
    """id and the nine model inputs as array<double> in slot order."""
    feats = featurize(needs)
    return feats.select("id", F.array(*[F.col(c).cast("double") for c in FEATURE_SLOTS]).alias("features"))


def scale_features(needs: DataFrame, net: Network | None = None) -> DataFrame:
    """id and the scaled inputs z0..z8 = (x_i - centre_i) / scale_i."""
    net = net or stand_in_network()
    feats = featurize(needs)
    return feats.select("id", *[((F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))).alias(f"z{i}")
                                for i, (c, m, s) in enumerate(zip(net.inputs, net.center, net.scale))])


def score_batched(needs: DataFrame, make_predict_fn: Callable, batch_size: int = 4096,
                  output: str = "risk_propensity") -> DataFrame:
    """Score valid requests with a caller-supplied model, loaded once per Python worker.

    ``make_predict_fn()`` is called on the worker and returns
    ``predict(x: np.ndarray[n, 9]) -> np.ndarray[n]`` on raw inputs in slot
    order (any scaling is part of the caller's model).
    """
    from pyspark.ml.functions import predict_batch_udf

    from advisor.session import ship_package
    ship_package(needs.sparkSession)
    udf = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(FEATURE_SLOTS)]])
    feats = featurize(needs)
    vec = F.array(*[F.col(c).cast("double") for c in FEATURE_SLOTS])
    return feats.select("id", udf(vec).alias(output))


def network_predict_fn(spec_json: str) -> Callable:
    """A ``make_predict_fn`` for ``score_batched`` that evaluates a serialised ``Network`` with NumPy."""
    def make():
        net = Network.from_json(spec_json)
        return lambda x: net.predict_numpy(x)
    return make


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

def _dbl(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _sql_activation(expr: str, kind: str) -> str:
    if kind == "relu":
        return f"greatest({_dbl(0)}, {expr})"
    if kind == "sigmoid":
        return f"1 / (1 + exp(-({expr})))"
    if kind == "tanh":
        return f"tanh({expr})"
    return expr


def network_sql_cte(net: Network, source: str, target: str) -> str:
    """CTEs evaluating ``net`` over ``source`` into ``target`` (all columns plus ``risk_propensity``)."""
    parts = [f"{target}_z AS (SELECT *, " + ", ".join(
        f"(CAST({c} AS DOUBLE) - {_dbl(m)}) / {_dbl(s)} AS z{i}"
        for i, (c, m, s) in enumerate(zip(net.inputs, net.center, net.scale))) + f" FROM {source})"]
    names = [f"z{i}" for i in range(len(net.inputs))]
    prev = f"{target}_z"
    for depth, layer in enumerate(net.layers):
        cols = []
        for j in range(len(layer.bias)):
            terms = [f"{_dbl(layer.weights[i][j])} * {n}" for i, n in enumerate(names) if layer.weights[i][j] != 0]
            cols.append(_sql_activation(" + ".join([_dbl(layer.bias[j]), *terms]), layer.activation) + f" AS l{depth}_{j}")
        cur = f"{target}_l{depth}"
        parts.append(f"{cur} AS (SELECT *, {', '.join(cols)} FROM {prev})")
        names = [f"l{depth}_{j}" for j in range(len(layer.bias))]
        prev = cur
    parts.append(f"{target} AS (SELECT *, {names[0]} AS risk_propensity FROM {prev})")
    return ",\n".join(parts)


VALID_NEEDS_SQL_CTE = """valid AS (
  SELECT * FROM needs
  WHERE age IS NOT NULL AND gender IS NOT NULL AND family_members IS NOT NULL
    AND financial_education IS NOT NULL AND NOT isnan(financial_education)
    AND income IS NOT NULL AND NOT isnan(income) AND wealth IS NOT NULL AND NOT isnan(wealth)
    AND income_investment IS NOT NULL AND accumulation_investment IS NOT NULL
    AND wealth > 0 AND income >= 0
)"""

FEATURES_SQL_CTE = f"""{VALID_NEEDS_SQL_CTE},
feats AS (
  SELECT * EXCLUDE (financial_status, risk_propensity), risk_propensity AS stored_risk,
         (pow(income, {_dbl(LAMBDA_INCOME)}) - 1) / {_dbl(LAMBDA_INCOME)} AS income_bc,
         (pow(wealth, {_dbl(LAMBDA_WEALTH)}) - 1) / {_dbl(LAMBDA_WEALTH)} AS wealth_bc,
         financial_education * ln(wealth) AS financial_status
  FROM valid
)"""

SCORED_SQL_CTE = f"""{FEATURES_SQL_CTE},
{network_sql_cte(stand_in_network(), "feats", "scored")}"""

SCORE_MODEL_SQL = f"WITH {SCORED_SQL_CTE}\nSELECT id, risk_propensity FROM scored"

ASSEMBLE_FEATURES_SQL = f"""WITH {FEATURES_SQL_CTE}
SELECT id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_SLOTS)}] AS features FROM feats"""

SCALE_FEATURES_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT id, {", ".join(f"z{i}" for i in range(len(FEATURE_SLOTS)))} FROM scored"""
