"""A small dense network evaluated as Spark column expressions.

The model is a scaler followed by dense layers.  Evaluating it with built-in
arithmetic keeps scoring inside the JVM (whole-stage code generation, no
Python worker); one projection per layer keeps the expression tree small.
Large or non-dense models go through ``advisor.operators.scoring.score_batched``
instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisor.config import FEATURE_SLOTS, LAMBDA_INCOME, LAMBDA_WEALTH


@dataclass(frozen=True)
class Dense:
    weights: list[list[float]]  # [inputs][units]
    bias: list[float]
    activation: str = "linear"  # linear | relu | sigmoid | tanh | clip01


@dataclass(frozen=True)
class Network:
    """Scaler (centre, scale per input) plus dense layers; the score is output unit 0.

    The two lambdas transform income and wealth before they become inputs.
    """
    inputs: list[str]
    center: list[float]
    scale: list[float]
    layers: list[Dense] = field(default_factory=list)
    lambda_income: float = LAMBDA_INCOME
    lambda_wealth: float = LAMBDA_WEALTH

    def to_json(self) -> str:
        return json.dumps({
            "inputs": self.inputs, "center": self.center, "scale": self.scale,
            "layers": [{"weights": l.weights, "bias": l.bias, "activation": l.activation} for l in self.layers],
            "lambda_income": self.lambda_income, "lambda_wealth": self.lambda_wealth,
        })

    @staticmethod
    def from_json(text: str) -> "Network":
        d = json.loads(text)
        return Network(d["inputs"], d["center"], d["scale"],
                       [Dense(l["weights"], l["bias"], l["activation"]) for l in d["layers"]],
                       d["lambda_income"], d["lambda_wealth"])

    def predict_numpy(self, x):
        """Reference evaluation on a NumPy matrix of raw inputs (rows x inputs)."""
        import numpy as np
        h = (np.asarray(x, dtype=float) - np.asarray(self.center)) / np.asarray(self.scale)
        for layer in self.layers:
            h = _activate_np(h @ np.asarray(layer.weights, dtype=float) + np.asarray(layer.bias), layer.activation)
        return h[:, 0]


def _activate_np(x, kind):
    import numpy as np
    if kind == "relu":
        return np.maximum(x, 0.0)
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-x))
    if kind == "tanh":
        return np.tanh(x)
    if kind == "clip01":
        return np.clip(x, 0.0, 1.0)
    return x


def _activate(x: Column, kind: str) -> Column:
    if kind == "relu":
        return F.greatest(F.lit(0.0), x)
    if kind == "sigmoid":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
    if kind == "tanh":
        return F.tanh(x)
    if kind == "clip01":
        return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
    if kind == "linear":
        return x
    raise ValueError(f"unknown activation {kind}")


def _affine(inputs: list[Column], weights: list[list[float]], bias: float, unit: int) -> Column:
    expr = F.lit(float(bias))
    for i, col in enumerate(inputs):
        w = float(weights[i][unit])
        if w != 0.0:
            expr = expr + col * F.lit(w)
    return expr


def scaled_columns(net: Network, prefix: str = "z") -> list[Column]:
    return [((F.col(name).cast("double") - F.lit(float(c))) / F.lit(float(s))).alias(f"{prefix}{i}")
            for i, (name, c, s) in enumerate(zip(net.inputs, net.center, net.scale))]


def apply_network(df: DataFrame, net: Network, output: str = "risk_propensity",
                  keep: list[str] | None = None) -> DataFrame:
    """Score every row of ``df`` (which holds the network's input columns).

    ``keep`` lists the columns carried through (default: all of ``df``).
    """
    keep = list(df.columns) if keep is None else keep
    carried = [F.col(c) for c in keep]
    names = [f"_z{i}" for i in range(len(net.inputs))]
    cur = df.select(*carried, *scaled_columns(net, "_z"))
    for depth, layer in enumerate(net.layers):
        units = len(layer.bias)
        nxt = [f"_h{depth}_{j}" for j in range(units)]
        cur = cur.select(*carried, *[
            _activate(_affine([F.col(n) for n in names], layer.weights, layer.bias[j], j), layer.activation).alias(nxt[j])
            for j in range(units)])
        names = nxt
    return cur.select(*carried, F.col(names[0]).alias(output))


def stand_in_network() -> Network:
    """Fixed stand-in for the trained model and scaler, which are not available.

    Scaler centre and scale per slot, then 9 inputs -> 3 ReLU units -> 1
    sigmoid output with W1[i][j] = ((3i + 5j) mod 7 - 3) / 8,
    b1 = [-0.25, 0, 0.25], W2 = [1, -1.5, 0.5], b2 = 0.  The scores carry no
    meaning about real risk; they make the pipeline checkable.
    """
    center = [54, 0.5, 2.5, 0.5, 6, 10, 0.5, 0.5, 3]
    scale = [20, 0.5, 2, 0.25, 4, 2, 0.5, 0.5, 2]
    w1 = [[((3 * i + 5 * j) % 7 - 3) / 8 for j in range(3)] for i in range(9)]
    hidden = Dense(w1, [-0.25, 0.0, 0.25], "relu")
    out = Dense([[1.0], [-1.5], [0.5]], [0.0], "sigmoid")
    return Network(list(FEATURE_SLOTS), [float(c) for c in center], [float(s) for s in scale], [hidden, out])
