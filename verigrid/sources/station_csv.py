"""Reader and parser for the station registry's CSV export.

Spark's CSV reader tolerates malformed quoting and would accept a truncated line as a station. The
export has one record per line, so lines are read as text and validated against the record format instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.functions.geodesy import is_valid_position
from verigrid.functions.identifiers import pad_station_id
from verigrid.functions.values import finite_or_null
from verigrid.sources import files

HEADER = ("STATION", "NAME", "LATITUDE", "LONGITUDE", "ELEVATION")
COLUMNS = ("file_name", "station", "station_name", "latitude", "longitude", "elevation")

# Matches a field and its trailing comma. The field is either quoted, with inner quotes doubled, or has no quotes.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_DECIMAL_PATTERN = r"\A[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a UTF-8 file, or of all files in a directory, as `file_name` and `csv_line`."""
    lines_df = files.strict_reader(spark).text(path)
    return lines_df.select("_metadata.file_name", F.col("value").alias("csv_line"))


def parse_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines, returning typed station rows and rejected lines with their `reason`.

    Headers and empty lines are skipped.
    """
    line = F.col("csv_line")
    terminated_line = F.concat(line, F.lit(","))
    is_header = line.rlike(rf'\A("?){HEADER[0]}\1(,|\z)')
    fields_df = lines_df.where((line != "") & ~is_header).withColumn(
        "fields", F.regexp_extract_all(terminated_line, F.lit(rf"\G{_FIELD_PATTERN}"))
    )
    station, name, latitude, longitude, elevation = (
        _unquote(F.get("fields", index)) for index in range(len(HEADER))
    )
    typed_df = fields_df.withColumns(
        {
            "station": F.nullif(station, F.lit("")),
            "station_name": F.nullif(name, F.lit("")),
            "latitude": _parse_decimal(latitude),
            "longitude": _parse_decimal(longitude),
            "elevation": _parse_decimal(elevation),
        }
    )
    checked_df = typed_df.withColumn(
        "reason",
        F.when(F.array_join("fields", ",") != line, "broken_quoting")
        .when(F.size("fields") != len(HEADER), "field_count")
        .when(F.isnull("station"), "no_station")
        .when(is_valid_position("longitude", "latitude"), None)
        .otherwise("bad_position"),
    )
    valid_df = checked_df.where(F.isnull("reason")).withColumn(
        "station", pad_station_id("station")
    )
    rejected_df = checked_df.where(F.isnotnull("reason"))
    return valid_df.select(*COLUMNS), rejected_df.select(*lines_df.columns, "reason")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
