"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from panelkit.plans import cleaning, daily, features, ingest, modeling, profiling, relational, reports, streams
from tests.oracle import assert_same_rows, data_dir, duck

CASES = [
    (features, n) for n in (
        "lag_features", "diff_features", "pct_change_features", "rolling_means", "rolling_stds",
        "exchange_rate_volatility", "lagged_mean", "inflation_volatility", "inflation_volatility_partial",
        "zero_fill_volatility", "shock_flags", "period_rank", "period_means", "macro_ratios",
        "per_capita_and_interactions", "power_and_trend", "crisis_flags", "shock_period_flag", "inflation_levels",
        "log_transforms", "time_split_three_way")
] + [
    (cleaning, n) for n in (
        "interpolate_levels", "interpolate_forward_by_split", "fill_carry", "fill_carry_then_median",
        "impute_by_rule", "rolling_median_mad", "hampel_filter", "hampel_report")
] + [
    (relational, n) for n in (
        "slice_panel", "drop_incomplete", "merge_sources", "compare_entity_coverage", "entity_coverage",
        "encode_entities")
] + [
    (profiling, n) for n in (
        "describe_panel", "missing_report", "profile_columns", "pair_correlation", "correlation_matrix",
        "box_stats", "histogram")
] + [
    (ingest, n) for n in (
        "parse_indicator_records", "parse_bulk_records", "parse_nested_map", "ingest_audit", "side_ingest_audit",
        "select_indicators", "resolve_area_names", "stack_long_sources", "dedupe_observations",
        "upsert_long_observations", "ingest_main_indicators", "ingest_exchange_rates", "align_bulk_indicators", "ingest_side_panel")
] + [
    (reports, n) for n in ("refetch_list", "panel_vintages", "regional_overview")
] + [
    (streams, "live_indicator_board")
] + [
    (modeling, n) for n in (
        "standard_scale", "robust_scale", "variance_filter", "correlation_filter", "make_sequences_next_step",
        "make_sequences_same_step", "latest_window", "r2_pooled", "r2_per_batch", "evaluate_forecast")
] + [(daily, "extract_features_and_split")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, module, name, scale):
    d = data_dir(scale)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, d), duck(d, sql))


def test_stage_panel_matches_sql(spark):
    d = data_dir("odd")
    assert_same_rows(relational.stage_panel(spark, d), duck(d, relational.READ_STAGE_PANEL_SQL))


def test_stream_equals_batch_parse(spark):
    d = data_dir("odd")
    assert_same_rows(streams.stream_indicator_responses(spark, d), duck(d, ingest.PARSE_INDICATOR_RECORDS_SQL))
