"""Each job against reference SQL run by DuckDB on the same delivered tables,
on the small tables and on the tables with odd rows (nulls, repeats,
repeated keys)."""

from __future__ import annotations

import pytest

from arrivals_engine.plans import (
    breakdowns,
    checks,
    codes,
    daily_fact,
    enrichment,
    history,
    kpis,
    model,
    reconcile,
    records,
    timeline,
    warehouse,
)
from arrivals_engine.sources import labels
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "immigration_fact": (model.fact_of, model.IMMIGRATION_FACT_SQL),
    "calendar_dim": (model.calendar_dim_of, model.CALENDAR_DIM_SQL),
    "airport_dim": (model.airport_dim_of, model.AIRPORT_DIM_SQL),
    "city_dim": (model.city_dim_of, model.CITY_DIM_SQL),
    "union_date_keys": (model.run_union_date_keys, model.UNION_DATE_KEYS_SQL),
    "arrivals_by_airport": (kpis.run_arrivals_by_airport, kpis.ARRIVALS_BY_AIRPORT_SQL),
    "airports_by_city_type": (kpis.run_airports_by_city_type, kpis.AIRPORTS_BY_CITY_TYPE_SQL),
    "arrivals_by_age_group": (kpis.run_arrivals_by_age_group, kpis.ARRIVALS_BY_AGE_GROUP_SQL),
    "peak_arrival_days": (kpis.run_peak_arrival_days, kpis.PEAK_ARRIVAL_DAYS_SQL),
    "arrivals_by_airport_type": (kpis.run_arrivals_by_airport_type, kpis.ARRIVALS_BY_AIRPORT_TYPE_SQL),
    "likely_destination_cities": (kpis.run_likely_destination_cities, kpis.LIKELY_DESTINATION_CITIES_SQL),
    "arrival_anomalies": (timeline.run_arrival_anomalies, timeline.ARRIVAL_ANOMALIES_SQL),
    "port_arrival_anomalies": (timeline.run_port_arrival_anomalies, timeline.PORT_ARRIVAL_ANOMALIES_SQL),
    "seasonal_trend": (timeline.run_seasonal_trend, timeline.SEASONAL_TREND_SQL),
    "monthly_port_arrivals": (timeline.run_monthly_port_arrivals, timeline.MONTHLY_PORT_ARRIVALS_SQL),
    "top_ports_by_month": (timeline.run_top_ports_by_month, timeline.TOP_PORTS_BY_MONTH_SQL),
    "rolling_port_arrivals": (timeline.run_rolling_port_arrivals, timeline.ROLLING_PORT_ARRIVALS_SQL),
    "year_over_year_monthly": (timeline.run_year_over_year_monthly, timeline.YEAR_OVER_YEAR_MONTHLY_SQL),
    "arrivals_by_weekday": (timeline.run_arrivals_by_weekday, timeline.ARRIVALS_BY_WEEKDAY_SQL),
    "departures_by_day": (timeline.run_departures_by_day, timeline.DEPARTURES_BY_DAY_SQL),
    "travellers_in_country_by_day": (timeline.run_travellers_in_country_by_day, timeline.TRAVELLERS_IN_COUNTRY_BY_DAY_SQL),
    "missing_arrival_days": (timeline.run_missing_arrival_days, timeline.MISSING_ARRIVAL_DAYS_SQL),
    "arrivals_rollup": (timeline.run_arrivals_rollup, timeline.ARRIVALS_ROLLUP_SQL),
    "length_of_stay_by_visa": (timeline.run_length_of_stay_by_visa, timeline.LENGTH_OF_STAY_BY_VISA_SQL),
    "missing_departure_rate_by_port": (breakdowns.run_missing_departure_rate_by_port, breakdowns.MISSING_DEPARTURE_RATE_BY_PORT_SQL),
    "visa_mix_by_country": (breakdowns.run_visa_mix_by_country, breakdowns.VISA_MIX_BY_COUNTRY_SQL),
    "gender_mix_by_age_group": (breakdowns.run_gender_mix_by_age_group, breakdowns.GENDER_MIX_BY_AGE_GROUP_SQL),
    "arrivals_by_airline": (breakdowns.run_arrivals_by_airline, breakdowns.ARRIVALS_BY_AIRLINE_SQL),
    "busiest_flights": (breakdowns.run_busiest_flights, breakdowns.BUSIEST_FLIGHTS_SQL),
    "parse_file_dates": (breakdowns.run_parse_file_dates, breakdowns.PARSE_FILE_DATES_SQL),
    "late_arriving_records": (breakdowns.run_late_arriving_records, breakdowns.LATE_ARRIVING_RECORDS_SQL),
    "stay_length_by_port": (breakdowns.run_stay_length_by_port, breakdowns.STAY_LENGTH_BY_PORT_SQL),
    "overstays_by_country": (breakdowns.run_overstays_by_country, breakdowns.OVERSTAYS_BY_COUNTRY_SQL),
    "stay_overruns": (breakdowns.run_stay_overruns, breakdowns.STAY_OVERRUNS_SQL),
    "state_demographics": (breakdowns.run_state_demographics, breakdowns.STATE_DEMOGRAPHICS_SQL),
    "city_race_shares": (breakdowns.run_city_race_shares, breakdowns.CITY_RACE_SHARES_SQL),
    "parse_format_labels": (codes.run_parse_format_labels, labels.FORMAT_LABELS_SQL),
    "classify_codes": (codes.run_classify_codes, labels.CLASSIFIED_CODES_SQL),
    "resolve_port_successors": (codes.run_resolve_port_successors, labels.PORT_SUCCESSORS_SQL),
    "arrivals_by_country": (codes.run_arrivals_by_country, codes.ARRIVALS_BY_COUNTRY_SQL),
    "arrivals_by_state": (codes.run_arrivals_by_state, codes.ARRIVALS_BY_STATE_SQL),
    "normalize_address_codes": (codes.run_normalize_address_codes, codes.NORMALIZE_ADDRESS_CODES_SQL),
    "unmatched_port_codes": (codes.run_unmatched_port_codes, codes.UNMATCHED_PORT_CODES_SQL),
    "shared_local_codes": (codes.run_shared_local_codes, codes.SHARED_LOCAL_CODES_SQL),
    "invalid_code_usage": (codes.run_invalid_code_usage, codes.INVALID_CODE_USAGE_SQL),
    "parse_airport_coordinates": (codes.run_parse_airport_coordinates, codes.PARSE_AIRPORT_COORDINATES_SQL),
    "validate_arrival_records": (codes.run_validate_arrival_records, codes.VALIDATE_ARRIVAL_RECORDS_SQL),
    "arrivals_by_resolved_airport": (codes.run_arrivals_by_resolved_airport, codes.ARRIVALS_BY_RESOLVED_AIRPORT_SQL),
    "arrivals_by_current_port": (codes.run_arrivals_by_current_port, codes.ARRIVALS_BY_CURRENT_PORT_SQL),
    "arrivals_with_code_labels": (enrichment.run_arrivals_with_code_labels, codes.ARRIVALS_WITH_CODE_LABELS_SQL),
    "arrivals_with_airport": (enrichment.run_arrivals_with_airport, enrichment.ARRIVALS_WITH_AIRPORT_SQL),
    "arrivals_with_state_demographics": (
        enrichment.run_arrivals_with_state_demographics,
        enrichment.ARRIVALS_WITH_STATE_DEMOGRAPHICS_SQL,
    ),
    "arrivals_with_calendar": (enrichment.run_arrivals_with_calendar, enrichment.ARRIVALS_WITH_CALENDAR_SQL),
    "check_duplicates": (checks.run_check_duplicates, checks.CHECK_DUPLICATES_SQL),
    "check_foreign_keys": (checks.run_check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "profile_columns": (checks.run_profile_columns, checks.PROFILE_COLUMNS_SQL),
    "count_rows": (checks.run_count_rows, checks.COUNT_ROWS_SQL),
    "count_distinct_rows": (checks.run_count_distinct_rows, checks.COUNT_DISTINCT_ROWS_SQL),
    "preview_rows": (checks.run_preview_rows, checks.PREVIEW_ROWS_SQL),
    "conform_to_schema": (warehouse.run_conform_to_schema, warehouse.CONFORM_TO_SCHEMA_SQL),
    "quarantine_rejected_rows": (warehouse.run_quarantine_rejected_rows, warehouse.QUARANTINE_REJECTED_ROWS_SQL),
    "load_star_schema": (warehouse.run_load_star_schema, warehouse.LOAD_STAR_SCHEMA_SQL),
    "read_arrivals_csv": (records.run_read_arrivals_csv, records.READ_ARRIVALS_CSV_SQL),
    "read_loaded_day": (daily_fact.run_read_loaded_day, daily_fact.LATEST_DAY_SQL),
    "arrival_record_history": (history.run_arrival_record_history, history.RECORD_HISTORY_SQL),
    "arrivals_as_reported": (history.run_arrivals_as_reported, history.ARRIVALS_AS_REPORTED_SQL),
    "check_port_airports": (reconcile.run_check_port_airports, reconcile.CHECK_PORT_AIRPORTS_SQL),
    "upsert_arrival_records": (records.run_upsert_arrival_records, records.UPSERT_ARRIVAL_RECORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, which):
    source = small_dir if which == "small" else odd_dir
    run, sql = CASES[name]
    con = duck_for(source)
    want = con.execute(sql).fetchall()
    assert_same_rows(run(spark, source), want)
