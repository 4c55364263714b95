"""JDBC database access through Spark's reader and writer, plus direct execution of statements Spark cannot run."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Rows per network round trip. Without a fetch size, some databases return the entire result set at once.
_JDBC_BATCH_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}


class Database:
    """A JDBC client that passes `options` (`user`, `password`, ...) unchanged to Spark's JDBC source.

    Identifiers are quoted, so they are case-sensitive.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark, self.url = spark, url
        self.options = {name: str(value) for name, value in (options or {}).items()}

    def name(self, *parts: str) -> str:
        quote = self._quote
        return ".".join(
            quote + part.replace(quote, quote * 2) + quote for part in parts
        )

    def read(
        self, source: str, predicates: Sequence[str] = ("1 = 1",), **options: str
    ) -> DataFrame:
        """Read a table or parenthesized subquery, with one task and connection for each disjoint predicate."""
        properties = {**_JDBC_BATCH_OPTIONS, **options, **self.options}
        return self.spark.read.jdbc(
            self.url, source, predicates=list(predicates), properties=properties
        )

    def ask(self, query: str) -> list[tuple]:
        """Run a query and collect its rows to the driver. Use only for small results."""
        return list(map(tuple, self.read(f"({query}) answer").collect()))

    def write(
        self, df: DataFrame, table: str, n_connections: int = 1, **options: str
    ) -> None:
        """Append rows, creating the table if it does not exist. Each task commits independently."""
        properties = {
            **_JDBC_BATCH_OPTIONS,
            "numPartitions": str(n_connections),
            **self.options,
            **options,
        }
        df.write.jdbc(self.url, table, "append", properties)

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns the affected row count.

        All statements commit together on exit, or roll back on error.
        """
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield lambda statement: connection.createStatement().executeUpdate(
                    statement
                )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def execute(self, statement: str) -> None:
        with self.transaction() as execute_update:
            execute_update(statement)

    def has_schema(self, schema: str) -> bool:
        with closing(self._connect()) as connection:
            return _has_matching_row(
                connection.getMetaData().getSchemas(), TABLE_SCHEM=schema
            )

    def has_table(self, schema: str, table: str) -> bool:
        """Look up the table in the database metadata, so a connection failure is never mistaken for a missing table."""
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getTables(None, schema, table, None)
            return _has_matching_row(result_set, TABLE_SCHEM=schema, TABLE_NAME=table)

    @cached_property
    def _quote(self) -> str:
        with closing(self._connect()) as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        if "driver" not in self.options:
            return java.sql.DriverManager.getConnection(self.url, properties)
        # Classes added with --jars are only visible to the context class loader.
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            class_loader.loadClass(self.options["driver"])
            .newInstance()
            .connect(self.url, properties)
        )


def _has_matching_row(result_set, **expected: str) -> bool:
    """Return whether a JDBC metadata result set has a row with exactly these column values."""
    while result_set.next():
        if all(result_set.getString(name) == value for name, value in expected.items()):
            return True
    return False
