"""Risk-propensity scoring and product matching for an advice service, on Spark.

Clients file advice requests (the ``needs`` table); every insert is announced
on a message topic (``notifications``).  The jobs in this package admit the
first five requests of each client, look the requests up, derive and scale
their features, score them with a small dense network, write the scores back
and count the catalogue products (``products``) that fit each client's goals
and risk.  Every step is a DataFrame function, so a batch backfill and a
checkpointed Structured Streaming job share the same code.

Sub-packages:

* ``sources``   - reading and conforming tables, snapshots and streams
* ``functions`` - column expressions: JSON decoding, features, the scorer
* ``operators`` - DataFrame -> DataFrame building blocks (quota, lookup, match)
* ``plans``     - whole jobs wired from operators, plus data-quality reports
* ``streaming`` - the stateful quota and the micro-batch advice job
"""

from advisor.config import QUOTA, LAMBDA_INCOME, LAMBDA_WEALTH

__all__ = ["QUOTA", "LAMBDA_INCOME", "LAMBDA_WEALTH"]
