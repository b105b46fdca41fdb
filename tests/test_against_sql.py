"""Compare every job expressible in SQL with its DuckDB reference query, including on edge-case rows."""

import pytest

from lanewise.plans import (
    benchmarks,
    benchmarks_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    hubs,
    hubs_sql,
    orders,
    orders_sql,
    panels,
    panels_sql,
    rankings,
    rankings_sql,
    routes,
    routes_sql,
    training,
    training_sql,
)
from tests.support import (
    assert_close,
    assert_matches_sql,
    run_jobs_concurrently,
    run_sql,
)

REFERENCE_SQL_BY_JOB = {
    cleaning.clean_orders: cleaning_sql.CLEAN_ORDERS,
    cleaning.clean_order_items: cleaning_sql.CLEAN_ORDER_ITEMS,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.clean_geolocation: cleaning_sql.CLEAN_GEOLOCATION,
    cleaning.clean_addresses: cleaning_sql.CLEAN_ADDRESSES,
    cleaning.clean_reviews: cleaning_sql.CLEAN_REVIEWS,
    cleaning.missing_value_report: cleaning_sql.MISSING_VALUE_REPORT,
    orders.build_region_nodes: orders_sql.REGION_NODES,
    orders.region_mappings: orders_sql.REGION_MAPPINGS,
    orders.product_volumes: orders_sql.PRODUCT_VOLUMES,
    orders.routed_order_lines: orders_sql.ROUTED_ORDER_LINES,
    orders.build_weekly_panel: orders_sql.WEEKLY_PANEL,
    orders.panel_metadata: orders_sql.PANEL_METADATA,
    orders.cleaned_weekly_panel: orders_sql.CLEANED_WEEKLY_PANEL,
    orders.line_freight_rates: orders_sql.LINE_FREIGHT_RATES,
    orders.trimmed_freight_lines: orders_sql.TRIMMED_FREIGHT_LINES,
    orders.freight_rate: orders_sql.FREIGHT_RATE,
    panels.route_stats: panels_sql.ROUTE_STATS,
    panels.build_dense_splits: panels_sql.DENSE_SPLITS,
    panels.build_sparse_splits: panels_sql.SPARSE_SPLITS,
    panels.split_stats: panels_sql.SPLIT_STATS,
    panels.multivariate_windows: panels_sql.MULTIVARIATE_WINDOWS,
    routes.seasonal_naive_backtest: routes_sql.SEASONAL_NAIVE_BACKTEST,
    routes.seasonal_naive_future: routes_sql.SEASONAL_NAIVE_FUTURE,
    routes.sample_median_forecast: routes_sql.SAMPLE_MEDIAN_FORECAST,
    routes.sampled_forecast_backtest: routes_sql.SAMPLED_FORECAST_BACKTEST,
    routes.four_week_blocks: routes_sql.FOUR_WEEK_BLOCKS,
    routes.route_mase: routes_sql.ROUTE_MASE,
    routes.forecast_kpis: routes_sql.FORECAST_KPIS,
    routes.top_origin_errors: routes_sql.TOP_ORIGIN_ERRORS,
    routes.pooled_metrics: routes_sql.POOLED_METRICS,
    routes.stitch_forecast: routes_sql.STITCHED_FORECAST,
    routes.route_model_scoring: routes_sql.TREND_LINE_ROUTES,
    routes.rolling_route_backtest: routes_sql.ROLLING_BACKTEST,
    hubs.period_demand: hubs_sql.PERIOD_DEMAND,
    hubs.shipping_cost_matrix: hubs_sql.SHIPPING_COST_MATRIX,
    hubs.hub_capacity: hubs_sql.HUB_CAPACITY,
    hubs.hub_set_bounds: hubs_sql.HUB_SET_BOUNDS,
    features.records_to_panel: features_sql.RECORDS_AS_PANEL,
    features.store_benchmark_series: features_sql.STORED_BENCHMARK_SERIES,
    features.left_padded_series: features_sql.LEFT_PADDED_SERIES,
    features.holdout_windows: features_sql.HOLDOUT_WINDOWS,
    features.scale_min_max: features_sql.MIN_MAX_SCALED,
    features.scale_robust: features_sql.ROBUST_SCALED,
    features.mean_to_date_labels: features_sql.MEAN_TO_DATE_LABELS,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.cyclic_features: features_sql.CYCLIC_FEATURES,
    features.position_features: features_sql.POSITION_FEATURES,
    benchmarks.batch_model_scoring: benchmarks_sql.DRIFT_FORECAST,
    benchmarks.direct_forecast: benchmarks_sql.TREND_LINE_FORECAST,
    benchmarks.recursive_forecast: benchmarks_sql.RECURSIVE_MEAN_FORECAST,
    benchmarks.series_metrics: benchmarks_sql.SERIES_METRICS,
    benchmarks.benchmark_datasets: benchmarks_sql.DATASET_BENCHMARK,
    benchmarks.context_horizon_sweep: benchmarks_sql.CONTEXT_HORIZON_SWEEP,
    benchmarks.reforecast_horizons: benchmarks_sql.REFORECAST_HORIZONS,
    rankings.pending_runs: rankings_sql.PENDING_RUNS,
    rankings.leaderboard: rankings_sql.LEADERBOARD,
    rankings.melt_scores: rankings_sql.LATEST_SCORES,
    rankings.dataset_ranks: rankings_sql.DATASET_RANKS,
    rankings.critical_difference: rankings_sql.CRITICAL_DIFFERENCE,
    rankings.score_summary: rankings_sql.SCORE_SUMMARY,
    rankings.score_gap_bands: rankings_sql.SCORE_GAP_BANDS,
    training.recipe_components: training_sql.RECIPE_COMPONENTS,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    yield from run_jobs_concurrently(
        request, lambda job: job(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(results, data_dir, job):
    assert_close(results[job].result(), run_sql(REFERENCE_SQL_BY_JOB[job], data_dir))


def test_corpus_matches_sql_excluding_noise(spark, data_dir):
    corpus = training.build_training_corpus(spark, data_dir)
    assert_matches_sql(corpus.drop("noise"), training_sql.NOISELESS_CORPUS, data_dir)
