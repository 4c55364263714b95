"""Station ID normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from verigrid.functions.values import ColumnOrName, column

STATION_ID_LENGTH = 11


def pad_station_id(station_id: ColumnOrName) -> Column:
    """Left-pad a station ID to restore the leading zeros lost when it is stored as a number.

    Zeros are inserted after any leading sign. Longer IDs, letter case, whitespace and nulls are preserved.
    """
    id_str = column(station_id).cast("string")
    sign = F.substring(id_str, 1, 1)
    unsigned = F.substring(id_str, 2, STATION_ID_LENGTH)
    return (
        F.when(F.length(id_str) >= STATION_ID_LENGTH, id_str)
        .when(
            sign.isin("+", "-"),
            F.concat(sign, F.lpad(unsigned, STATION_ID_LENGTH - 1, "0")),
        )
        .otherwise(F.lpad(id_str, STATION_ID_LENGTH, "0"))
    )
