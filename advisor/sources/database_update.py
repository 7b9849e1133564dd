"""Writing scores back into a live database table, each batch in one transaction.

The tasks put their rows into a staging table, in parallel.  Then one
transaction updates the request table from them and notes the batch as applied,
so other users of the database see all of a batch or nothing of it, and a batch
that is written again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from advisor.session import ship_package

STAGED, APPLIED = "staged_scores", "applied_score_batches"
CREATE = [f"CREATE TABLE IF NOT EXISTS {STAGED} (batch_id BIGINT, id BIGINT, risk_propensity DOUBLE PRECISION, "
          "financial_status DOUBLE PRECISION)",
          f"CREATE TABLE IF NOT EXISTS {APPLIED} (batch_id BIGINT PRIMARY KEY)"]


def run_statements(connect: Callable, *statements: str) -> list[tuple]:
    """Run SQL statements in one transaction and return the rows of the last one, if it has any."""
    connection = connect()
    try:
        cursor = connection.cursor()
        for statement in statements:
            cursor.execute(statement)
        rows = cursor.fetchall() if cursor.description else []
        connection.commit()
        return rows
    finally:
        connection.close()  # without a commit, this rolls back


def update_scores(scores: DataFrame, connect: Callable, batch_id: int, table: str = "needs", mark: str = "?") -> bool:
    """Set risk_propensity and financial_status by id in a database table; never insert a row.

    ``scores`` has one row per id.  ``connect`` opens a DB-API connection (not
    in autocommit mode) on the driver and on the executors, and ``mark`` is its
    placeholder for a value.  Ids that the table lacks are ignored.  Returns
    False, and changes nothing, if the batch was applied before.
    """
    ship_package(scores.sparkSession)
    batch_id = int(batch_id)
    run_statements(connect, *CREATE)
    if run_statements(connect, f"SELECT batch_id FROM {APPLIED} WHERE batch_id = {batch_id}"):
        return False
    run_statements(connect, f"DELETE FROM {STAGED} WHERE batch_id = {batch_id}")  # of a run that failed
    insert = f"INSERT INTO {STAGED} VALUES ({', '.join([mark] * 4)})"

    def stage_rows(rows) -> None:
        connection = connect()
        try:
            connection.cursor().executemany(insert, [(batch_id, *row) for row in rows])
            connection.commit()
        finally:
            connection.close()

    scores.select("id", "risk_propensity", "financial_status").foreachPartition(stage_rows)
    # A task that ran twice staged equal rows twice, hence MAX.
    new = lambda column: f"{column} = (SELECT MAX(s.{column}) FROM {STAGED} s WHERE s.batch_id = {batch_id} AND s.id = {table}.id)"
    run_statements(connect, f"INSERT INTO {APPLIED} VALUES ({batch_id})",
                   f"UPDATE {table} SET {new('risk_propensity')}, {new('financial_status')} "
                   f"WHERE id IN (SELECT id FROM {STAGED} WHERE batch_id = {batch_id})",
                   f"DELETE FROM {STAGED} WHERE batch_id = {batch_id}")
    return True
