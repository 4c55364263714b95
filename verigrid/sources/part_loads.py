"""Append to a database table in partitions of bounded size, committing each exactly once.

Spark commits JDBC writes per task, so a retried task may commit twice. To avoid duplicates, a load has three steps:

1. Tasks write to a staging table. Each row is tagged with its partition ID and the ID of the attempt that wrote it.
2. One small transaction records each partition, with one complete attempt, in a commit log. The load is now pending.
3. For each partition, a transaction deletes its log entry and copies that attempt's rows to the target.

A load that fails before step 2 leaves the target unchanged. One that fails later is completed from the commit log by
the next load, before the target's latest date is used. No statement processes more than one partition's rows.
"""

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from verigrid.runtime import materialize_with_count
from verigrid.sources.database import Database

PART_ROWS = 1_000_000


class PartitionLoader:
    """Load one table over `n_connections` concurrent connections, using `TABLE_due_parts` as the commit log."""

    def __init__(self, database: Database, schema: str, table: str, n_connections: int):
        self.database = database
        self.schema = schema
        self.table = table
        self.n_connections = n_connections
        self.ledger = f"{table}_due_parts"

    def append(self, df: DataFrame) -> None:
        self.finish()
        rows, n_rows = materialize_with_count(
            df.withColumn("staged_part", F.monotonically_increasing_id())
        )
        if not n_rows:
            return
        n_partitions = max(-(-n_rows // PART_ROWS), self.n_connections)
        staging_table = f"staging_{uuid.uuid4().hex}"
        rows = rows.withColumn(
            "staged_part", F.pmod(F.xxhash64("staged_part"), n_partitions).cast("int")
        )
        self.database.write(_add_attempt_id(rows).limit(0), self._name(staging_table))
        try:
            self._fill(
                staging_table,
                _add_attempt_id(rows.repartitionById(n_partitions, "staged_part")),
            )
            self._index(staging_table)
            partition_ids, row_counts = zip(
                *rows.groupBy("staged_part").count().collect()
            )
            with ThreadPoolExecutor(self.n_connections) as pool:
                log_entries = list(
                    pool.map(
                        partial(self._entry, staging_table), partition_ids, row_counts
                    )
                )
        except BaseException:
            self.database.execute(f"DROP TABLE {self._name(staging_table)}")
            raise
        self._enter(log_entries)
        self.finish()

    def finish(self) -> None:
        """Copy pending partitions to the target table, then drop their staging tables."""
        if not self.database.has_table(self.schema, self.ledger):
            return
        pending_entries = self.database.ask(
            f"SELECT staging, part, attempt FROM {self._name(self.ledger)}"
        )
        for staging_table in {entry[0] for entry in pending_entries}:
            columns = ", ".join(
                map(
                    self.database.name,
                    self.database.read(self._name(staging_table)).columns[:-2],
                )
            )
            _, partition_ids, attempt_ids = zip(
                *(entry for entry in pending_entries if entry[0] == staging_table)
            )
            with ThreadPoolExecutor(self.n_connections) as pool:
                list(
                    pool.map(
                        partial(self._copy, columns, staging_table),
                        partition_ids,
                        attempt_ids,
                    )
                )
            self.database.execute(f"DROP TABLE {self._name(staging_table)}")

    def _fill(self, staging_table: str, rows: DataFrame) -> None:
        self.database.write(rows, self._name(staging_table), self.n_connections)

    def _index(self, staging_table: str) -> None:
        """Index the partition ID to avoid full scans. Column stores have no indexes and use data skipping instead."""
        index_name = self.database.name(f"{staging_table}_parts")
        partition_column = self.database.name("staged_part")
        try:
            self.database.execute(
                f"CREATE INDEX {index_name} ON {self._name(staging_table)} ({partition_column})"
            )
        except Py4JJavaError as error:
            logging.getLogger(__name__).info(
                "the staging table has no index: %s", error.java_exception
            )

    def _entry(self, staging_table: str, part: int, n_rows: int) -> str:
        """Return the SQL values for a partition's commit log entry, choosing an attempt that wrote all its rows."""
        attempt_column = self.database.name("staged_attempt")
        attempt_counts = self.database.ask(
            f"SELECT {attempt_column}, COUNT(*) n {self._rows_of(staging_table, part)} GROUP BY {attempt_column}"
        )
        for attempt_id, n_written in attempt_counts:
            if n_written == n_rows:
                return f"('{staging_table}', {part}, {attempt_id})"
        raise OSError(
            f"no attempt wrote the {n_rows} rows of part {part} to {staging_table}"
        )

    def _enter(self, log_entries: list[str]) -> None:
        log_table = self._name(self.ledger)
        if not self.database.has_table(self.schema, self.ledger):
            columns = "staging VARCHAR(64) NOT NULL, part INTEGER NOT NULL, attempt BIGINT NOT NULL"
            self.database.execute(
                f"CREATE TABLE {log_table} ({columns}, PRIMARY KEY (staging, part))"
            )
        with self.database.transaction() as execute_update:
            for entry in log_entries:
                execute_update(f"INSERT INTO {log_table} VALUES {entry}")

    def _copy(
        self, columns: str, staging_table: str, part: int, attempt_id: int
    ) -> None:
        from_clause = f"{self._rows_of(staging_table, part)} AND {self.database.name('staged_attempt')} = {attempt_id}"
        with self.database.transaction() as execute_update:
            if execute_update(
                f"DELETE FROM {self._name(self.ledger)} WHERE staging = '{staging_table}' AND part = {part}"
            ):
                execute_update(
                    f"INSERT INTO {self._name(self.table)} ({columns}) SELECT {columns} {from_clause}"
                )

    def _rows_of(self, staging_table: str, part: int) -> str:
        return f"FROM {self._name(staging_table)} WHERE {self.database.name('staged_part')} = {part}"

    def _name(self, table: str) -> str:
        return self.database.name(self.schema, table)


def _add_attempt_id(rows: DataFrame) -> DataFrame:
    """Add `staged_attempt`, a random ID that is regenerated each time a partition is computed."""

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().int % 2**62
        return (
            batch.append_column("staged_attempt", pa.repeat(attempt_id, len(batch)))
            for batch in batches
        )

    return rows.mapInArrow(
        tag_batches, StructType([*rows.schema]).add("staged_attempt", LongType())
    )
