"""Read a column's maximum from Parquet footer statistics instead of scanning rows."""

import logging
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.sources.files import strict_reader

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_column_max(spark: SparkSession, path: str, column: str) -> Any:
    """Return a column's maximum, or None if it has no values.

    Falls back to a full scan only if a file has no statistics for the column. Other errors propagate.
    """
    try:
        return build_max_query(spark, path, column).first()[0]
    except (PySparkException, Py4JJavaError) as error:
        if "No min/max found" not in str(error):
            raise
    logging.getLogger(__name__).warning(
        "a file of %s has no statistics for %s, so its rows are scanned", path, column
    )
    return strict_reader(spark).parquet(path).agg(F.max(column)).first()[0]


def build_max_query(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Build the query for `read_column_max` in a separate session, so its config does not affect other queries."""
    session = spark.newSession()
    for key, value in {
        **dict(spark.conf.getAll.items() - session.conf.getAll.items()),
        **_AGGREGATE_PUSHDOWN_CONF,
    }.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return strict_reader(session).parquet(path).agg(F.max(column))
