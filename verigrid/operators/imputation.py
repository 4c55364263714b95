"""Bias-corrected imputation of missing station days from neighbouring stations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.operators.districts import District, compare_neighbours, count_and_median

# Maximum number of recipient stations for which a donor's observations are replicated at once.
TAKERS_PER_TASK = 200


def estimate_missing_days(
    days: DataFrame, positions: DataFrame, neighbours: DataFrame, least_shared: int
) -> DataFrame:
    """Impute missing dates between each station's first and last observation, returning `n_donors` and donor medians.

    A `neighbour` qualifies as a donor if it shares at least `least_shared` dates with the station. Its maximum
    temperature is bias-corrected by their mean difference on those dates, and its precipitation is used unchanged.
    Only observed days are used as input, and dates without a donor are omitted.

    Each station is compared with its neighbours' observations within its district. Only dates present in the district
    are processed, so even a gap of decades adds no cost.
    """

    def impute_district(district: District) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        is_observed = ~np.isnan(district.own["tmax"])
        difference = district.own["tmax"] - district.nearby["tmax"]
        n_shared = np.count_nonzero(~np.isnan(difference), axis=2, keepdims=True)
        bias_correction = np.nansum(difference, axis=2, keepdims=True) / n_shared.clip(
            1
        )
        is_donor = n_shared >= max(least_shared, 1)
        cumulative_count = is_observed.cumsum(axis=1)
        n_donors, tmax = count_and_median(
            np.where(is_donor, district.nearby["tmax"] + bias_correction, np.nan)
        )
        _, precipitation = count_and_median(
            np.where(is_donor, district.nearby["precipitation"], np.nan)
        )
        is_missing = (
            ~is_observed
            & (cumulative_count > 0)
            & (cumulative_count < cumulative_count[:, -1:])
        )
        return is_missing & (n_donors > 0), {
            "n_donors": n_donors,
            "tmax": tmax,
            "precipitation": precipitation,
        }

    value_columns = ["tmax", "precipitation"]
    output_schema = "n_donors int, tmax double, precipitation double"
    return compare_neighbours(
        days,
        positions,
        neighbours,
        value_columns,
        impute_district,
        output_schema,
        TAKERS_PER_TASK,
    )


def union_observed_and_estimated(days: DataFrame, estimates: DataFrame) -> DataFrame:
    """Union observed and imputed days with an `estimated` flag. Imputed rows have a null minimum and zero reports."""
    flagged_estimates = estimates.withColumns(
        {"estimated": F.lit(True), "n_reports": F.lit(0)}
    )
    return days.withColumn("estimated", F.lit(False)).unionByName(
        flagged_estimates, allowMissingColumns=True
    )
