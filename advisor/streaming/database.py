"""New rows of a live database table as a stream, with their ids as offsets.

The database needs no trigger and no relay process: each micro-batch asks for
the largest id and reads the rows above the last one, in parallel id ranges.
The checkpoint keeps the id reached, so rows inserted while the stream is down
are announced when it starts again, and rows that are updated later are not
announced twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from advisor.session import ship_package

ROW = "id long, client_id long"


class IdRange(InputPartition):
    """The ids above ``after``, up to and including ``upto``."""

    def __init__(self, after: int, upto: int):
        self.after, self.upto = after, upto


class InsertReader(DataSourceStreamReader):
    """Reads (id, client_id) of new rows through any DB-API connection."""

    def __init__(self, connect: Callable, table: str, after: int, ids_per_task: int, held_back: int):
        self.connect, self.table, self.after = connect, table, after
        self.ids_per_task, self.held_back = ids_per_task, held_back

    def _rows(self, query: str) -> Iterator[tuple]:
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(query)
            while rows := cursor.fetchmany(10_000):
                yield from rows
        finally:
            connection.close()

    def initialOffset(self) -> dict:
        return {"id": self.after}

    def latestOffset(self) -> dict:
        largest = next(self._rows(f"SELECT MAX(id) FROM {self.table}"))[0]
        # Never behind an id that was reached before, even if its row was deleted.
        self.after = max(self.after, (largest or 0) - self.held_back)
        return {"id": self.after}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        self.after = max(self.after, end["id"])
        steps = range(start["id"], end["id"], self.ids_per_task)
        return [IdRange(after, min(after + self.ids_per_task, end["id"])) for after in steps]

    def read(self, partition: IdRange) -> Iterator[tuple]:
        # Both bounds are whole numbers of our own, so they can stand in the text of the query.
        yield from self._rows(f"SELECT id, client_id FROM {self.table} "
                              f"WHERE id > {int(partition.after)} AND id <= {int(partition.upto)}")


def inserted_rows(spark: SparkSession, connect: Callable, table: str = "needs", after: int = 0,
                  ids_per_task: int = 100_000, held_back: int = 0) -> DataFrame:
    """A stream of (id, client_id), one row per row inserted into a database table.

    ``connect`` opens a DB-API connection; the driver and the executors call
    it.  The first run starts above the id ``after``, later ones where the
    checkpoint says.  Ids must grow in the order of inserts.  Where transactions
    can commit in another order, ``held_back`` leaves that many of the latest
    ids to later micro-batches.
    """
    ship_package(spark)

    class InsertSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"inserts_of_{table}"

        def schema(self) -> str:
            return ROW

        def streamReader(self, schema) -> InsertReader:
            return InsertReader(connect, table, after, ids_per_task, held_back)

    spark.dataSource.register(InsertSource)
    return spark.readStream.format(InsertSource.name()).load()
