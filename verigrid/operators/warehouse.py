"""Daily aggregates and climatology, pushed down to the database that stores the reports.

Only aggregated rows are transferred, over parallel JDBC connections. Results match those of `observations`. Station IDs
are padded before grouping, because the daily maximum must cover all variants of an ID before days are averaged.
The database collation must be case-sensitive; it may either ignore or respect trailing spaces.
"""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verigrid.functions.identifiers import STATION_ID_LENGTH
from verigrid.functions.values import fahrenheit_to_celsius, inches_to_mm
from verigrid.settings import PRECIPITATION_SENTINEL, TEMPERATURE_SENTINEL
from verigrid.sources.jdbc import JdbcTable
from verigrid.sources.periods import Periods
from verigrid.sources.schemas import REPORTS_SCHEMA


class Dialect(NamedTuple):
    """Templates for database-specific SQL expressions."""

    day_of_year: str = "EXTRACT(DOY FROM {0})"
    number_as_text: str = "CAST({0} AS VARCHAR(40))"


# Keyed by JDBC subprotocol. Other databases fall back to the default PostgreSQL syntax.
DIALECTS = {
    "derby": Dialect(
        # Meeus 1991, chapter 7.
        day_of_year=(
            "(275 * MONTH({0}) / 9 + DAY({0}) - 30 - (MONTH({0}) + 9) / 12 * CASE WHEN MOD(YEAR({0}), 4) = 0"
            " AND (MOD(YEAR({0}), 100) <> 0 OR MOD(YEAR({0}), 400) = 0) THEN 1 ELSE 2 END)"
        ),
        number_as_text="TRIM(CAST({0} AS CHAR(40)))",
    )
}


class Warehouse:
    """Pushdown queries on a JDBC reports table. Raises if the table does not match the reports schema."""

    def __init__(self, table: JdbcTable):
        REPORTS_SCHEMA.conform(table.database.read(table.name))
        self.table = table
        self.stored = REPORTS_SCHEMA.stored_names(table.columns)
        self.dialect = DIALECTS.get(table.database.url.split(":")[1], Dialect())

    def days(self, dates: Collection[date] | None = None) -> DataFrame:
        """The `daily_observations` of some dates or of all history. Each connection takes a range of dates."""
        date_filter = self.table.condition(
            None if dates is None else Periods.days(self.stored["obs_date"], dates)
        )
        queries = (
            self.daily_sql(f"{date_filter} AND {split}")
            for split in self.table.even_splits(self._day, date_filter)
        )
        daily_df = self._gathered(
            queries,
            "obs_date date, tmax double, tmin double, inches double, n_reports long",
        )
        return daily_df.select(
            "station",
            "obs_date",
            *(fahrenheit_to_celsius(name).alias(name) for name in ("tmax", "tmin")),
            inches_to_mm("inches").alias("precipitation"),
            "n_reports",
        )

    def climatology(self, doys: Collection[int]) -> DataFrame:
        """Return each station's full-history `clim_tmax` for the given days of the year, split across connections."""
        doys, n_splits = sorted(doys) or [0], self.table.n_splits
        queries = (
            self.climatology_sql(doys[split::n_splits])
            for split in range(min(n_splits, len(doys)))
        )
        # Grouping tells Catalyst that the keys are unique, so it can eliminate the join and the scan if they are unused.
        grouped_means = self._gathered(queries, "doy int, mean double").groupBy(
            "station", "doy"
        )
        return grouped_means.agg(
            fahrenheit_to_celsius(F.max("mean")).alias("clim_tmax")
        )

    def days_with_climatology(self, dates: Collection[date]) -> DataFrame:
        climatology_df = self.climatology({day.timetuple().tm_yday for day in dates})
        return (
            self.days(dates)
            .withColumn("doy", F.dayofyear("obs_date"))
            .join(climatology_df, ["station", "doy"], "left")
        )

    def daily_sql(self, condition: str) -> str:
        tmin = self._reading("temperature_minimum")
        rain = self._reading("precipitation")
        is_valid_rain = _is_valid_reading_sql(rain, PRECIPITATION_SENTINEL)
        extra_columns = f"CASE WHEN {_is_valid_reading_sql(tmin, TEMPERATURE_SENTINEL)} THEN {tmin} END tmin, {rain} rain"
        return (
            "SELECT padded, observed, MAX(tmax) highest, MIN(tmin) lowest, SUM(rain) inches, COUNT(*) n_reports"
            f" FROM {self._reports(f'{is_valid_rain} AND {condition}', extra_columns)} GROUP BY padded, observed"
        )

    def climatology_sql(self, doys: Collection[int]) -> str:
        doy = self.dialect.day_of_year.format(self._day)
        reports_sql = self._reports(
            f"{doy} IN ({', '.join(map(str, doys))})", f"{doy} day_no"
        )
        daily_max_sql = f"SELECT padded, day_no, MAX(tmax) highest FROM {reports_sql} GROUP BY padded, day_no, observed"
        return f"SELECT padded, day_no, AVG(highest) mean_highest FROM ({daily_max_sql}) maxima GROUP BY padded, day_no"

    def _reports(self, condition: str, extra_columns: str) -> str:
        """Build a subquery for reports that match `condition` and have a station, date and valid maximum temperature."""
        keys_not_null = f"{self._column('station')} IS NOT NULL AND {self._column('obs_date')} IS NOT NULL"
        tmax = self._reading("temperature_maximum")
        return (
            f"(SELECT {self._padded_station()} padded, {self._day} observed, {tmax} tmax, {extra_columns}"
            f" FROM {self.table.name}"
            f" WHERE {keys_not_null} AND {_is_valid_reading_sql(tmax, TEMPERATURE_SENTINEL)} AND {condition}) reports"
        )

    def _padded_station(self) -> str:
        """Build the SQL equivalent of `pad_station_id`, with a `|` suffix to keep trailing spaces significant."""
        is_string = self.table.columns[self.stored["station"]].startswith(
            ("string", "char", "varchar")
        )
        cast_template = (
            "CAST({0} AS VARCHAR(1000))" if is_string else self.dialect.number_as_text
        )
        suffixed_id = f"({cast_template.format(self._column('station'))} || '|')"
        padding = f"SUBSTR('{'0' * STATION_ID_LENGTH}', LENGTH({suffixed_id}))"
        return (
            f"CASE WHEN LENGTH({suffixed_id}) > {STATION_ID_LENGTH} THEN {suffixed_id}"
            f" WHEN SUBSTR({suffixed_id}, 1, 1) IN ('+', '-') THEN SUBSTR({suffixed_id}, 1, 1) || {padding} || SUBSTR({suffixed_id}, 2)"
            f" ELSE {padding} || {suffixed_id} END"
        )

    @property
    def _day(self) -> str:
        is_date = self.table.columns[self.stored["obs_date"]] == "date"
        return (
            self._column("obs_date")
            if is_date
            else f"CAST({self._column('obs_date')} AS DATE)"
        )

    def _reading(self, name: str) -> str:
        return f"CAST({self._column(name)} AS DOUBLE PRECISION)"

    def _column(self, name: str) -> str:
        return self.table.database.name(self.stored[name])

    def _gathered(self, queries: Iterable[str], columns_ddl: str) -> DataFrame:
        """Read each query in its own task and union the results as `station` plus the columns in `columns_ddl`."""
        schema = StructType.fromDDL(f"station string, {columns_ddl}")
        union_df = reduce(
            DataFrame.union,
            (self.table.database.read(f"({sql}) rolled_up") for sql in queries),
        )
        typed_df = union_df.toDF(*schema.names).select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )
        return typed_df.withColumn(
            "station", F.expr("left(station, length(station) - 1)")
        )


def _is_valid_reading_sql(value: str, sentinel: float) -> str:
    # Range checks work for both single and double precision, and databases sort NaN above all numbers.
    return f"{value} BETWEEN -1E300 AND 1E300 AND ABS({value} - {sentinel}) > {sentinel * 1e-7:E}"
