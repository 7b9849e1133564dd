"""JDBC reads and appends against an in-process Derby database (no server)."""

from __future__ import annotations

import uuid

from advisor.sources.jdbc import append_jdbc, read_jdbc_needs, read_jdbc_table
from advisor.sources.tables import read_needs

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_partitioned_read_round_trip(spark, small_dir):
    url = f"jdbc:derby:memory:advisor_{uuid.uuid4().hex[:8]};create=true"
    # Derby cannot store NaN, so rows holding one are left out of this round trip.
    doubles = ["financial_education", "risk_propensity", "income", "wealth", "financial_status"]
    needs = read_needs(spark, small_dir).filter(" AND ".join(f"NOT coalesce(isnan({c}), false)" for c in doubles))
    append_jdbc(needs, url, "needs", DERBY)
    back = read_jdbc_needs(spark, url, "needs", num_partitions=4, properties=DERBY)
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == needs.schema
    assert back.exceptAll(needs).count() == 0 and needs.exceptAll(back).count() == 0
    assert read_jdbc_table(spark, url, "needs", properties=DERBY).filter("id < 10").count() == \
        needs.filter("id < 10").count()
