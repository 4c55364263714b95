"""Domain defaults and the key columns that identify runs, cells and cases."""

from typing import NamedTuple


class Country(NamedTuple):
    """A country's name in the region table and its code in product names."""

    name: str
    code: str


COUNTRY = Country("United States of America", "USA")

MODELS = ("GFS", "ECMWF")

# Last forecast day of each lead window.
HORIZONS = (1, 2, 5, 7, 10, 15)

# Days to wait for late-arriving observations before a date is complete enough for verification.
SETTLING_DAYS = 3

# Sentinel values for missing readings in station reports.
TEMPERATURE_SENTINEL = 9999.9
PRECIPITATION_SENTINEL = 99.9

# Regularization penalty on the weights of a fitted spline.
DAMPING = 1e-9

# Map contour levels, in degrees Celsius and millimetres.
TMAX_LEVELS = (15, 17.5, 20, 22.5, 25, 27.5, 30, 32.5, 35, 37.5, 40)
TMAX_ERROR_LIMIT = 10
TMAX_ERROR_STEP = 1
PRECIPITATION_LEVELS = (0, 5, 10, 20, 30, 40, 50, 70, 90, 120, 150, 200, 250)
PRECIPITATION_ERROR_STEP = 10

# Minimum daily precipitation, in millimetres, for a day to count as wet.
WET_DAY_MM = 5

SCORED_VARIABLES = ("tmax", "tmin", "precipitation")
MAPPED_VARIABLES = ("tmax", "precipitation")

RUN_KEY = ("model", "run_datetime")
FIELD_KEY = (*RUN_KEY, "forecast_date")
CELL_KEY = (*FIELD_KEY, "latitude", "longitude")
PAIR_KEY = (*FIELD_KEY, "station")
CASE_KEY = (*RUN_KEY, "horizon")
SURFACE_KEY = (*CASE_KEY, "variable")
