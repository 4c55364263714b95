"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField

from verigrid.functions.values import verbatim

# Source types that may be cast to each declared type. Databases differ in how they store
# numbers and times, station ids are often stored as numbers, and Spark infers the types of
# partition columns. Timezone-aware timestamps are read in the session time zone, which should be UTC.
_INTEGER_TYPES = {"byte", "short", "integer", "long", "decimal"}
_TEMPORAL_TYPES = {"string", "date", "timestamp", "timestamp_ntz"}
_ACCEPTED_TYPES = {
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float"},
    "string": _INTEGER_TYPES | {"char", "varchar", "date"},
    "date": _TEMPORAL_TYPES,
    "timestamp": _TEMPORAL_TYPES,
    "timestamp_ntz": _TEMPORAL_TYPES,
}


class SchemaError(ValueError):
    """Raised when a source is missing a required column or has an incompatible column type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and Spark SQL types, including optional columns and aliases."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns case-insensitively and cast them to their declared types.

        Passing a schema to Spark's readers would silently fill missing columns with nulls,
        so the source schema is validated instead. Undeclared columns are dropped.
        """
        names = self.stored_names(df.columns).items()
        return df.select(
            [
                self._typed(df.schema[source_name], self.columns[name]).alias(name)
                for name, source_name in names
            ]
        )

    def stored_names(self, columns: Iterable[str]) -> dict[str, str]:
        """Map declared column names to source names. Raise `SchemaError` if a required column is missing."""
        source_names = {column.lower(): column for column in columns}
        resolved_names = {
            name: source_names.get(name) or source_names.get(self.aliases.get(name))
            for name in self.columns
        }
        for name, source_name in resolved_names.items():
            if not source_name and name not in self.optional:
                raise SchemaError(f"{self.name} lacks the column {name}")
        return {
            name: source_name
            for name, source_name in resolved_names.items()
            if source_name
        }

    def _typed(self, source_field: StructField, target_type: str) -> Column:
        value = verbatim(source_field.name)
        source_type = source_field.dataType.simpleString()
        if source_type.lower() == target_type:
            return value
        if source_field.dataType.typeName() not in _ACCEPTED_TYPES.get(target_type, ()):
            raise SchemaError(
                f"{self.name}.{source_field.name} is {source_type}, not {target_type}"
            )
        # Cast floats via string: widening a 32-bit 99.9 directly would not match the sentinel 99.9.
        return (value.cast("string") if source_type == "float" else value).cast(
            target_type
        )


REPORTS_SCHEMA = TableSchema(
    "obs_raw",
    {
        "id": "bigint",
        "obs_date": "date",
        "partition_key": "string",
        "precipitation": "double",
        "station": "string",
        "temperature_maximum": "double",
        "temperature_minimum": "double",
    },
    aliases={"obs_date": "date"},
)

REPLICA_SCHEMA = TableSchema(
    "obs_replica", {**REPORTS_SCHEMA.columns, "imported_at": "timestamp"}
)

LEGACY_REPORTS_SCHEMA = TableSchema(
    "obs_legacy",
    {
        "station_id": "string",
        "obs_date": "string",
        "maxtemp": "double",
        "mintemp": "double",
        "prcipitation": "double",
    },
    aliases={"obs_date": "date"},
)

STATIONS_SCHEMA = TableSchema(
    "stations", {"station": "string", "longitude": "double", "latitude": "double"}
)

STATION_LINES_SCHEMA = TableSchema(
    "station_csv", {"file_name": "string", "csv_line": "string"}
)

GFS = TableSchema(
    "gfs_forecast",
    {
        "run_datetime": "timestamp_ntz",
        "forecast_date": "date",
        "latitude": "double",
        "longitude": "double",
        "precipitation": "double",
        "temperature_minimum": "double",
        "temperature_maximum": "double",
    },
)

MULTIPLIER_COLUMN = "precipitation_unit_multiplier"

ECMWF = TableSchema(
    "ecmwf_forecast",
    {**GFS.columns, MULTIPLIER_COLUMN: "double"},
    optional=(MULTIPLIER_COLUMN,),
    aliases={MULTIPLIER_COLUMN: "precipitation_unit multiplier"},
)

FORECAST_SCHEMAS = {"GFS": GFS, "ECMWF": ECMWF}

REGIONS_SCHEMA = TableSchema(
    "regions",
    {
        "region_id": "bigint",
        "admin_name": "string",
        "region_name": "string",
        "name_en": "string",
        "polygons": "array<array<array<struct<lon:double,lat:double>>>>",
    },
    aliases={"admin_name": "admin", "region_name": "name", "polygons": "geometry"},
)

REGION_FEATURES_SCHEMA = TableSchema(
    "region_features", {"feature_id": "bigint", "feature_json": "string"}
)
