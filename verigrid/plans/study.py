"""The default study period (late spring 2024), used by jobs when no dates are specified."""

from datetime import UTC, date, datetime

OBSERVATIONS_FROM = date(2024, 5, 1)
RUN_DATETIME = datetime(2024, 5, 27)
HORIZON = 5
BOOTSTRAP_DELIVERY = "2024-06-05"
TEST_FROM = date(2024, 6, 8)
ANALYSIS_DATE = date(2024, 6, 11)
LOAD_TIME = datetime(2024, 6, 15, tzinfo=UTC)
