"""Registry of named jobs. Each takes a SparkSession and the archive directory and returns a DataFrame."""

from tapewatch.models.anomaly_risk import anomaly_risk_model
from tapewatch.models.profile_clusters import stock_profile_clusters
from tapewatch.models.unusual_ticks import unusual_tick_scores
from tapewatch.models.volume_forecast import next_month_volume_forecast
from tapewatch.plans.anomaly_reports import (
    anomaly_aftermath,
    anomaly_episodes,
    anomaly_parameter_sweep,
    false_alarms,
    hopping_window_ranges,
    market_stress_windows,
    relative_anomalies,
    split_adjusted_anomalies,
)
from tapewatch.plans.backfill import (
    adjusted_price_history,
    backfill_monthly_summary,
    backfill_price_anomalies,
    backfill_result_topics,
    enriched_ticks,
)
from tapewatch.plans.daily_reports import (
    clipped_range_baseline,
    daily_market_breadth,
    market_sensitivity,
    max_drawdown,
    rolling_close_stats,
    share_splits,
    smoothed_daily_range,
    trailing_year_range,
)
from tapewatch.plans.deliveries import (
    load_quote_files,
    merge_delivery_into_monthly,
    quarantine_quote_lines,
    quote_files_to_topic,
    upsert_daily_quotes,
)
from tapewatch.plans.directory import (
    issuer_groups,
    symbol_directory,
    symbol_name_history,
)
from tapewatch.plans.estimates import (
    approx_active_stocks,
    approx_heavy_stocks,
    approx_range_quantiles,
)
from tapewatch.plans.lateness_reports import (
    anomalies_changed_by_late_ticks,
    anomaly_update_log,
    grace_period_sweep,
    late_window_audit,
)
from tapewatch.plans.monthly_reports import (
    exchange_monthly_totals,
    month_over_month,
    monthly_anomaly_overview,
    monthly_candles,
    monthly_update_log,
    monthly_volume_leaders,
    summary_rollup,
)
from tapewatch.plans.published import (
    newest_anomalies,
    newest_months,
    published_key_catalog,
    record_defects,
    record_regressions,
)
from tapewatch.plans.quality import (
    feed_health,
    file_delivery_report,
    missing_trading_days,
    replayed_quote_lines,
    suspect_ticks,
    unlisted_stocks,
)
from tapewatch.plans.related_stocks import (
    approx_similar_stocks,
    co_anomaly_groups,
    co_anomaly_pairs,
)
from tapewatch.streaming.anomalies import (
    stream_closed_anomalies,
    stream_price_anomalies,
    stream_watermarked_anomalies,
)
from tapewatch.streaming.boards import stream_latest_quotes, stream_new_extremes
from tapewatch.streaming.indexing import (
    index_anomaly_records,
    index_monthly_records,
    stream_anomaly_month_context,
)
from tapewatch.streaming.live_names import (
    stream_held_ticks,
    stream_monthly_live_names,
    stream_name_at_arrival,
)
from tapewatch.streaming.monitor import stream_live_refresh, stream_monitor_app
from tapewatch.streaming.monthly import (
    stream_deduplicated_monthly,
    stream_monthly_resume,
    stream_monthly_summary,
    stream_seeded_monthly,
)
from tapewatch.streaming.names import symbol_files_to_name_table
from tapewatch.streaming.publisher import stream_folders_to_topics

__all__ = [
    "adjusted_price_history",
    "anomalies_changed_by_late_ticks",
    "anomaly_aftermath",
    "anomaly_episodes",
    "anomaly_parameter_sweep",
    "anomaly_risk_model",
    "anomaly_update_log",
    "approx_active_stocks",
    "approx_heavy_stocks",
    "approx_range_quantiles",
    "approx_similar_stocks",
    "backfill_monthly_summary",
    "backfill_price_anomalies",
    "backfill_result_topics",
    "clipped_range_baseline",
    "co_anomaly_groups",
    "co_anomaly_pairs",
    "daily_market_breadth",
    "enriched_ticks",
    "exchange_monthly_totals",
    "false_alarms",
    "feed_health",
    "file_delivery_report",
    "grace_period_sweep",
    "hopping_window_ranges",
    "index_anomaly_records",
    "index_monthly_records",
    "issuer_groups",
    "late_window_audit",
    "load_quote_files",
    "market_sensitivity",
    "market_stress_windows",
    "max_drawdown",
    "merge_delivery_into_monthly",
    "missing_trading_days",
    "month_over_month",
    "monthly_anomaly_overview",
    "monthly_candles",
    "monthly_update_log",
    "monthly_volume_leaders",
    "newest_anomalies",
    "newest_months",
    "next_month_volume_forecast",
    "published_key_catalog",
    "quarantine_quote_lines",
    "quote_files_to_topic",
    "record_defects",
    "record_regressions",
    "relative_anomalies",
    "replayed_quote_lines",
    "rolling_close_stats",
    "share_splits",
    "smoothed_daily_range",
    "split_adjusted_anomalies",
    "stock_profile_clusters",
    "stream_anomaly_month_context",
    "stream_closed_anomalies",
    "stream_deduplicated_monthly",
    "stream_folders_to_topics",
    "stream_held_ticks",
    "stream_latest_quotes",
    "stream_live_refresh",
    "stream_monitor_app",
    "stream_monthly_live_names",
    "stream_monthly_resume",
    "stream_monthly_summary",
    "stream_name_at_arrival",
    "stream_new_extremes",
    "stream_price_anomalies",
    "stream_seeded_monthly",
    "stream_watermarked_anomalies",
    "summary_rollup",
    "suspect_ticks",
    "symbol_directory",
    "symbol_files_to_name_table",
    "symbol_name_history",
    "trailing_year_range",
    "unlisted_stocks",
    "unusual_tick_scores",
    "upsert_daily_quotes",
]
