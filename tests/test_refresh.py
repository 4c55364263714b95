from datetime import date

import pytest

from tests import samples
from tests.compare import assert_tables_equal, run_sql_definition, rows
from verigrid.plans import observations, refresh


def test_refresh_without_new_deliveries_reports_no_changes(spark, odd_data):
    verification_df = refresh.refresh_verification(
        spark, odd_data, bootstrap_through="2999"
    )
    assert set(
        rows(verification_df, "status", "n_added", "n_changed", "precipitation_shift")
    ) == {("current", 0, 0, 0.0)}
    daily_df = observations.refresh_daily_table(
        spark, odd_data, bootstrap_through="2999"
    )
    assert set(rows(daily_df, "change")) == {("unchanged",)}
    assert_tables_equal(
        daily_df.drop("change"), run_sql_definition("obs_daily", odd_data)
    )
