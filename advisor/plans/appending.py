"""Several writers that append submitted forms to the request table at the same time.

All writers see the same forms.  A hash of request_ref deals them out, so a form
and its copies belong to one writer.  Writer w of n takes only ids that leave
the remainder w when divided by n, and writes to a folder of its own, so the
writers need not wait for each other and can't take each other's ids.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import NEEDS_COLUMNS
from advisor.operators.forms import appendable_forms, max_id, validate_new_requests
from advisor.operators.sequence import consecutive_ids

ORDER = ["submitted_at", "request_ref"]


def append_share(forms: DataFrame, needs: DataFrame, needs_dir: str, writer: int, writers: int) -> None:
    """Append one writer's share of the forms under ``needs_dir``, with ids above all that the table holds.

    A writer that failed is started again in the same way: forms that the table
    has already are left out.  All writers at work at one time must be given the
    same number ``writers``; a later run may use another.
    """
    share = appendable_forms(forms).filter(F.pmod(F.xxhash64("request_ref"), F.lit(writers)) == writer)
    largest = max_id(needs)
    try:
        held = forms.sparkSession.read.schema("id long, request_ref string").parquet(needs_dir)
        largest = max(largest, max_id(held))
        share = share.join(held.select("request_ref"), "request_ref", "left_anti")
    except AnalysisException:  # the first append creates the folder
        pass
    first = largest + 1 + (writer - largest - 1) % writers
    numbered = consecutive_ids(share, ORDER, 0, "_number").withColumn("id", F.lit(first) + F.col("_number") * writers)
    score = F.lit(None).cast("double").alias("risk_propensity")
    rows = numbered.select(*[score if c == "risk_propensity" else F.col(c) for c in NEEDS_COLUMNS], "request_ref")
    rows.write.mode("append").parquet(f"{needs_dir}/writer={writer}")


def append_concurrently(forms: DataFrame, needs: DataFrame, needs_dir: str, quarantine_dir: str, writers: int = 4) -> DataFrame:
    """Append forms with ``writers`` writers at once; quarantine forms without a client.

    Returns the appended rows of the request table, with their request_ref.
    Existing rows stay as they are; ids can have gaps.
    """
    quarantine = validate_new_requests(forms).filter(F.col("reason") == "no_client")
    quarantine.write.mode("overwrite").parquet(quarantine_dir)
    with ThreadPoolExecutor(writers) as pool:
        for done in [pool.submit(append_share, forms, needs, needs_dir, w, writers) for w in range(writers)]:
            done.result()
    types = ", ".join(f"{c} {dict(needs.dtypes)[c]}" for c in NEEDS_COLUMNS)
    return forms.sparkSession.read.schema(f"{types}, request_ref string").parquet(needs_dir).select(*NEEDS_COLUMNS, "request_ref")
