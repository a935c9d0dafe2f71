"""Registry of queries that can be run by name against a directory of raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from retail_marts.baskets import itemsets, network, pairs
from retail_marts.models import (
    anomalies,
    cancellation,
    categories,
    demand,
    elasticity,
    recommendations,
    repeat_purchase,
    segments,
)
from retail_marts.operators import conform, dimensions, enrich
from retail_marts.plans import (
    change_capture,
    compaction,
    daily_upsert,
    dimension_load,
    fact_load,
    full_refresh,
    wide_table,
)
from retail_marts.quality import (
    feed,
    files,
    keys,
    outliers,
    profile,
    reconciliation,
    rejects,
    spellings,
    upserts,
)
from retail_marts.reports import (
    active_customers,
    bridge,
    countries,
    customers,
    invoices,
    price_history,
    products,
    returns,
    top_prices,
    trends,
)
from retail_marts.sources import csv_archive
from retail_marts.streaming import (
    accounts,
    cancellations,
    dedup,
    fact_reports,
    ingest,
    late_products,
    price_volume,
    revenue,
    sessions,
)

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


# Analyses return a DataFrame for the caller to publish.
ANALYSES = _index_by_name(
    csv_archive.csv_header_scan,
    csv_archive.csv_schema_scan,
    conform.typed_orders,
    conform.typed_products,
    dimensions.validate_products,
    dimensions.validate_customers,
    enrich.attach_price,
    enrich.attach_country,
    enrich.matched_lines,
    countries.customers_per_country,
    countries.top_countries,
    countries.country_revenue,
    countries.country_avg_transaction,
    countries.country_price_volume,
    countries.country_top_products,
    products.price_volume,
    products.price_volume_correlation,
    products.product_abc_classes,
    top_prices.monthly_top_prices,
    top_prices.monthly_price_rank,
    top_prices.monthly_top_products,
    invoices.invoice_totals,
    invoices.approx_invoice_quantiles,
    trends.revenue_cube,
    trends.daily_revenue_trend,
    customers.customer_rfm,
    customers.cohort_retention,
    active_customers.approx_active_customers,
    returns.cancellation_matching,
    returns.product_return_rates,
    price_history.product_price_history,
    price_history.customer_country_history,
    price_history.revenue_restatement,
    price_history.revenue_at_order_time,
    bridge.revenue_bridge,
    change_capture.product_change_capture,
    profile.raw_column_profile,
    profile.approx_hot_keys,
    keys.orphan_keys,
    keys.duplicate_dimension_keys,
    spellings.key_repairs,
    spellings.country_spellings,
    reconciliation.revenue_reconciliation,
    feed.hourly_feed_health,
    feed.feed_completeness,
    files.order_file_audit,
    outliers.quantity_outliers,
    rejects.reject_count,
    upserts.upsert_audit,
    pairs.basket_pairs,
    pairs.similar_products,
    itemsets.frequent_itemsets,
    network.product_families,
    network.product_centrality,
    segments.customer_segments,
    recommendations.product_recommendations,
    repeat_purchase.repeat_purchase_model,
    demand.demand_forecast,
    elasticity.price_elasticity,
    cancellation.cancellation_risk,
    anomalies.revenue_anomaly_alerts,
    categories.product_categories,
)

# Jobs write their own outputs to the given zones.
JOBS = _index_by_name(
    daily_upsert.product_daily_upsert,
    daily_upsert.customer_daily_upsert,
    wide_table.enriched_order_lines,
    price_history.top_price_drops,
    rejects.validate_orders,
)

# Replays run a batch load or stream over the full archive, isolated from the published data.
REPLAYS = _index_by_name(
    dimension_load.dimension_load,
    dimension_load.dimension_extra_columns,
    fact_load.fact_load,
    full_refresh.full_refresh,
    daily_upsert.upsert_merge,
    compaction.order_table_compaction,
    ingest.order_file_stream,
    ingest.stream_static_enrich,
    fact_reports.stream_fact_load,
    fact_reports.report_publication,
    price_volume.stream_price_volume,
    revenue.incremental_monthly_revenue,
    revenue.stream_hourly_sales,
    revenue.stream_priced_on_arrival,
    late_products.stream_late_products,
    dedup.stream_order_dedup,
    sessions.stream_invoice_sessions,
    cancellations.stream_quick_cancellations,
    accounts.stream_customer_totals,
    accounts.stream_top_countries,
)

QUERIES = ANALYSES | JOBS | REPLAYS
