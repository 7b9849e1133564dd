"""Feature derivation for the risk model.

* ``financial_status`` = financial education x natural log of the raw wealth
  (before any power transform).
* ``income_bc`` / ``wealth_bc``: Box-Cox transforms with the fitted lambdas.
* A request can be scored only when every answer is present and finite,
  wealth is positive and income is not negative; other rows go to rejects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisor.config import FEATURE_SLOTS, FLOAT_ANSWERS, LAMBDA_INCOME, LAMBDA_WEALTH, REQUIRED_ANSWERS


def financial_status(education: Column | str = "financial_education", wealth: Column | str = "wealth") -> Column:
    education = F.col(education) if isinstance(education, str) else education
    wealth = F.col(wealth) if isinstance(wealth, str) else wealth
    return education * F.log(wealth)


def box_cox(x: Column | str, lam: float) -> Column:
    """(x^lambda - 1) / lambda, or ln x when lambda is 0."""
    x = F.col(x) if isinstance(x, str) else x
    if lam == 0:
        return F.log(x)
    return (F.pow(x, F.lit(float(lam))) - F.lit(1.0)) / F.lit(float(lam))


def is_missing(name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if name in FLOAT_ANSWERS else c.isNull()


def any_missing(names: list[str] = REQUIRED_ANSWERS) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(n) for n in names])


def invalid_reason() -> Column:
    """First rule a request breaks, or NULL for a request that can be scored."""
    return (F.when(any_missing(), F.lit("missing_input"))
            .when(F.col("wealth") <= 0, F.lit("wealth_not_positive"))
            .when(F.col("income") < 0, F.lit("income_negative")))


def is_valid() -> Column:
    """A request can be scored: all answers present and finite, wealth > 0, income >= 0."""
    return ~any_missing() & (F.col("wealth") > 0) & (F.col("income") >= 0)


def valid_requests(needs: DataFrame) -> DataFrame:
    return needs.filter(is_valid())


def with_features(df: DataFrame, lambda_income: float = LAMBDA_INCOME,
                  lambda_wealth: float = LAMBDA_WEALTH) -> DataFrame:
    """Add the derived model inputs; the stored financial_status is replaced."""
    return (df.withColumn("income_bc", box_cox("income", lambda_income))
              .withColumn("wealth_bc", box_cox("wealth", lambda_wealth))
              .withColumn("financial_status", financial_status()))


def feature_columns() -> list[Column]:
    """The nine model inputs, as doubles, in slot order."""
    return [F.col(name).cast("double") for name in FEATURE_SLOTS]
