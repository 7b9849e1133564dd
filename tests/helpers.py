"""Builders for small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json

from advisor.config import NEEDS_SCHEMA, NOTIFICATION_SCHEMA

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def needs_df(spark, rows):
    """rows: dicts with any of the needs columns; missing answers default to a valid request."""
    base = dict(age=40, gender=1, family_members=2, financial_education=0.5, risk_propensity=None,
                income=10.0, wealth=100.0, income_investment=1, accumulation_investment=0,
                financial_status=0.0, client_id=1)
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[f.name] for f in NEEDS_SCHEMA.fields))
    return spark.createDataFrame(full, NEEDS_SCHEMA)


def record(seq, value, partition=0, key=None, seconds=None, topic="notifications"):
    """A topic record at offset ``seq``; ``value`` is text, a dict (JSON-encoded) or None."""
    if isinstance(value, dict):
        value = json.dumps(value)
    ts = T0 + dt.timedelta(seconds=seq if seconds is None else seconds)
    return (None if key is None else key.encode(), None if value is None else value.encode(), topic,
            partition, seq, ts, 0)


def records_df(spark, recs):
    return spark.createDataFrame(recs, NOTIFICATION_SCHEMA)


def products_df(spark, rows):
    """rows: (product_id, income, accumulation, risk)."""
    return spark.createDataFrame(
        [(pid, f"product {pid}", inc, acc, risk) for pid, inc, acc, risk in rows],
        "product_id bigint, product_name string, income int, accumulation int, risk double")
