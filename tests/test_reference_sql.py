"""Each query against its reference SQL on the sf0.01 tables and on the odd
tables (nulls, repeated rows and keys)."""

import pytest

from tarmac.queries import flights, staging, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (flights.airport_daily_stats, flights.AIRPORT_DAILY_STATS_SQL),
    (flights.flight_indicators, flights.FLIGHT_INDICATORS_SQL),
    (flights.airport_day_count, flights.AIRPORT_DAY_COUNT_SQL),
    (flights.airport_monthly_stats, flights.AIRPORT_MONTHLY_STATS_SQL),
    (flights.airport_yearly_stats, flights.AIRPORT_YEARLY_STATS_SQL),
    (flights.airport_weekday_stats, flights.AIRPORT_WEEKDAY_STATS_SQL),
    (flights.carrier_daily_stats, flights.CARRIER_DAILY_STATS_SQL),
    (flights.route_stats, flights.ROUTE_STATS_SQL),
    (flights.airport_hourly_delay_profile, flights.AIRPORT_HOURLY_DELAY_PROFILE_SQL),
    (flights.carrier_monthly_stats, flights.CARRIER_MONTHLY_STATS_SQL),
    (flights.arrival_airport_daily_stats, flights.ARRIVAL_AIRPORT_DAILY_STATS_SQL),
    (flights.national_daily_stats, flights.NATIONAL_DAILY_STATS_SQL),
    (flights.airport_overall_stats, flights.AIRPORT_OVERALL_STATS_SQL),
    (flights.transform_totals_reconciliation, flights.TRANSFORM_TOTALS_RECONCILIATION_SQL),
    (flights.latest_airport_days, flights.LATEST_AIRPORT_DAYS_SQL),
    (flights.top_delay_airport_days, flights.TOP_DELAY_AIRPORT_DAYS_SQL),
    (flights.airport_rolling_7day_delay_rate, flights.AIRPORT_ROLLING_7DAY_DELAY_RATE_SQL),
    (flights.airport_daily_stats_as_of, flights.AIRPORT_DAILY_STATS_AS_OF_SQL),
    (flights.restated_airport_days, flights.RESTATED_AIRPORT_DAYS_SQL),
    (flights.late_arriving_flights, flights.LATE_ARRIVING_FLIGHTS_SQL),
    (flights.knock_on_delays, flights.KNOCK_ON_DELAYS_SQL),
    (flights.flag_encoding_profile, flights.FLAG_ENCODING_PROFILE_SQL),
    (flights.duplicate_raw_rows, flights.DUPLICATE_RAW_ROWS_SQL),
    (flights.origin_code_variants, flights.ORIGIN_CODE_VARIANTS_SQL),
    (flights.flight_file_audit, flights.FLIGHT_FILE_AUDIT_SQL),
    (staging.staged_stats_typed_read, staging.STAGED_STATS_TYPED_READ_SQL),
    (staging.conform_warehouse_types, staging.CONFORM_WAREHOUSE_TYPES_SQL),
    (staging.key_violations, staging.KEY_VIOLATIONS_SQL),
    (staging.staged_stats_consistency, staging.STAGED_STATS_CONSISTENCY_SQL),
    (warehouse.duplicate_keys, warehouse.DUPLICATE_KEYS_SQL),
    (warehouse.earliest_loaded_rows, warehouse.EARLIEST_LOADED_ROWS_SQL),
    (warehouse.staged_vs_warehouse_diff, warehouse.STAGED_VS_WAREHOUSE_DIFF_SQL),
    (warehouse.table_row_counts, warehouse.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, tables, query, reference):
    tables_dir = request.getfixturevalue(tables)
    assert_same(query(spark, tables_dir), reference, tables_dir)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_delays_against_expectation(spark, request, tables):
    """Sums of fractions depend on their order in the last places, so they are compared as such."""
    tables_dir = request.getfixturevalue(tables)
    expected = {r[0]: r[1:] for r in duck(tables_dir).execute(flights.AIRPORT_DELAY_VS_EXPECTED_SQL).fetchall()}
    found = {r[0]: tuple(r[1:]) for r in flights.airport_delay_vs_expected(spark, tables_dir).collect()}
    assert found.keys() == expected.keys()
    for airport, values in found.items():
        assert values == pytest.approx(expected[airport], rel=1e-9)
    assert sum(v[1] for v in found.values()) == pytest.approx(sum(v[2] for v in found.values()))
