"""Registry of the jobs and reports that run on a data folder's tables, keyed by query name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfgap.plans.availability.in_stock_rates import (
    availability_cube,
    broken_size_runs,
)
from shelfgap.plans.availability.outages import (
    phantom_stock_runs,
    restock_survival,
    stockout_episodes,
)
from shelfgap.plans.availability.summaries import (
    approx_stock_quantiles,
    approx_stockout_reach,
)
from shelfgap.plans.availability.supply import launch_delays, transfer_candidates
from shelfgap.plans.cascade.backtest import cascade_backtest
from shelfgap.plans.cascade.explain import cascade_explanation
from shelfgap.plans.cascade.job import cascade_estimate
from shelfgap.plans.cascade.refresh import cascade_incremental_refresh
from shelfgap.plans.cascade.restatements import estimate_restatements
from shelfgap.plans.cascade.steps import (
    demand_profiles,
    panel_prepare,
    panel_stock_states,
    quantity_frequencies,
    series_activity,
)
from shelfgap.plans.cascade.thresholds import floorset_threshold_sweep
from shelfgap.plans.cascade.variants import (
    cascade_by_class,
    cascade_past_only,
    cascade_uniform_rounding,
)
from shelfgap.plans.demand.censored import censored_demand_rates
from shelfgap.plans.demand.combined import (
    estimator_comparison,
    unconstrained_demand_panel,
)
from shelfgap.plans.demand.cover import days_of_cover
from shelfgap.plans.demand.factors import demand_factors
from shelfgap.plans.demand.pooled import pooled_demand_model
from shelfgap.plans.demand.store_peers import store_weekday_clusters
from shelfgap.plans.demand.substitution import color_substitution_lift
from shelfgap.plans.forest.baseline import (
    series_validation_metrics,
    units_confusion_matrix,
)
from shelfgap.plans.forest.batches import forest_resume
from shelfgap.plans.forest.diagnostics import (
    forest_calibration,
    forest_feature_importance,
    forest_quality_report,
)
from shelfgap.plans.forest.feature_table import feature_table_build
from shelfgap.plans.forest.from_export import forest_from_daily_export
from shelfgap.plans.forest.job import forest_estimate, forest_results_append
from shelfgap.plans.forest.refit import forest_incremental_refit
from shelfgap.plans.forest.saved_models import forest_store_and_score
from shelfgap.plans.forest.steps import (
    cohort_extract,
    forest_class_probabilities,
    model_input_split,
    series_flag_counts,
    series_screening,
    window_flag_counts,
)
from shelfgap.plans.forest.validation import (
    forest_cross_validation,
    forest_grid_search,
    forest_leakage_check,
    forest_time_holdout,
)
from shelfgap.plans.ingest.csv_lines import daily_csv_ingest
from shelfgap.plans.ingest.merge import daily_drop_merge
from shelfgap.plans.missed_units.merchandise import (
    missed_units_pareto,
    missed_units_rollup,
    size_curves,
)
from shelfgap.plans.missed_units.outage_costs import (
    missed_revenue,
    missed_units_by_outage,
)
from shelfgap.plans.missed_units.stores import (
    forest_missed_units_by_region,
    missed_units_store_week,
    top_missed_skus,
)
from shelfgap.plans.missed_units.uncertainty import missed_units_interval
from shelfgap.plans.quality.accounting import cascade_row_accounting
from shelfgap.plans.quality.flags import flag_reconciliation
from shelfgap.plans.quality.gaps import presentation_gaps
from shelfgap.plans.quality.input_rules import (
    cascade_input_validation,
    feature_table_validation,
)
from shelfgap.streaming.daily_rows import (
    stream_daily_upsert,
    stream_demand_profiles,
    stream_panel_prepare,
)
from shelfgap.streaming.flag_rows import (
    stream_flag_mismatches,
    stream_open_outages,
    stream_series_eligibility,
    stream_weekly_stockouts,
)
from shelfgap.streaming.scoring import stream_forest_scoring, stream_stockout_scoring

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        cascade_estimate,
        panel_prepare,
        panel_stock_states,
        demand_profiles,
        series_activity,
        quantity_frequencies,
        cascade_backtest,
        cascade_explanation,
        cascade_incremental_refresh,
        estimate_restatements,
        floorset_threshold_sweep,
        cascade_by_class,
        cascade_uniform_rounding,
        cascade_past_only,
        forest_estimate,
        forest_results_append,
        feature_table_build,
        forest_from_daily_export,
        series_flag_counts,
        window_flag_counts,
        cohort_extract,
        series_screening,
        model_input_split,
        forest_class_probabilities,
        series_validation_metrics,
        units_confusion_matrix,
        forest_resume,
        forest_feature_importance,
        forest_calibration,
        forest_quality_report,
        forest_incremental_refit,
        forest_store_and_score,
        forest_cross_validation,
        forest_time_holdout,
        forest_leakage_check,
        forest_grid_search,
        daily_csv_ingest,
        daily_drop_merge,
        cascade_row_accounting,
        flag_reconciliation,
        presentation_gaps,
        cascade_input_validation,
        feature_table_validation,
        missed_units_rollup,
        missed_units_pareto,
        size_curves,
        missed_units_by_outage,
        missed_revenue,
        missed_units_store_week,
        top_missed_skus,
        forest_missed_units_by_region,
        missed_units_interval,
        availability_cube,
        broken_size_runs,
        stockout_episodes,
        restock_survival,
        phantom_stock_runs,
        approx_stockout_reach,
        approx_stock_quantiles,
        launch_delays,
        transfer_candidates,
        censored_demand_rates,
        estimator_comparison,
        unconstrained_demand_panel,
        days_of_cover,
        demand_factors,
        pooled_demand_model,
        store_weekday_clusters,
        color_substitution_lift,
        stream_panel_prepare,
        stream_daily_upsert,
        stream_demand_profiles,
        stream_weekly_stockouts,
        stream_series_eligibility,
        stream_open_outages,
        stream_flag_mismatches,
        stream_stockout_scoring,
        stream_forest_scoring,
    )
}
