"""Job registry, grouped by area. Each job takes a SparkSession and a source folder and returns a DataFrame."""

from tallydock.analytics import (
    demand,
    drift,
    effects,
    lateness,
    outlook,
    root_causes,
    segments,
    shortages,
    summaries,
)
from tallydock.plans import (
    corrections,
    dimensions,
    facts,
    gate,
    hosted,
    landing,
    rebuild,
    sharing,
    shipping,
    target_changes,
    withdrawal,
)
from tallydock.quality import census, flags, inventory, keys, profile, samples, uploads
from tallydock.reports import (
    cube,
    customers,
    delays,
    executive,
    metrics,
    monthly,
    narrative,
    orders,
    products,
    targets,
    trends,
)
from tallydock.streaming import (
    alerts,
    feed,
    kpis,
    matching,
    order_fact,
    outbox,
    unattended,
)

JOBS = {
    "loads": (
        rebuild.warehouse_rebuild,
        facts.load_order_line_fact,
        facts.load_order_fact,
        facts.quarantine_order_lines,
        dimensions.load_dim_customers,
        dimensions.load_dim_products,
        dimensions.load_dim_targets,
        target_changes.append_targets,
        target_changes.merge_target_changes,
        corrections.merge_line_corrections,
        gate.strict_load_gate,
        landing.land_fact_files,
        landing.land_dimension_files,
        landing.import_csv_folder,
        hosted.hosted_warehouse_build,
        hosted.hosted_flag_repair,
        hosted.hosted_flag_backfill,
        shipping.ship_lines_to_hosted,
        withdrawal.withdraw_lines,
        sharing.share_warehouse,
    ),
    "reports": (
        monthly.kpi_customer_month,
        monthly.kpi_customer_month_raw,
        monthly.hosted_kpi_customer_month,
        monthly.kpi_current_month,
        monthly.kpi_reporting_month,
        monthly.volume_vs_line,
        monthly.ontime_infull_breakdown,
        metrics.kpi_metric_table,
        cube.kpi_cube,
        orders.order_kpi_customer_month,
        orders.order_kpi_from_lines,
        targets.kpi_vs_target,
        targets.kpi_vs_target_as_of,
        targets.latest_kpi,
        targets.target_gaps,
        targets.target_miss_streaks,
        targets.worst_customers_by_month,
        trends.otif_trend,
        trends.rolling_otif,
        trends.kpi_year_to_date,
        trends.kpi_restatements,
        trends.otif_change_attribution,
        customers.customer_order_summary,
        customers.chain_scorecard,
        customers.shortfall_value,
        products.product_revenue,
        products.product_revenue_trimmed,
        products.line_product_names,
        products.product_fill_rates,
        products.shortfall_pareto,
        delays.delivery_delay_profile,
        delays.daily_overdue_backlog,
        executive.executive_summary,
        narrative.executive_narrative,
    ),
    "checks": (
        inventory.row_counts,
        inventory.stored_inventory,
        census.date_range,
        census.load_reconciliation,
        keys.key_violations,
        keys.orphan_keys,
        keys.product_key_match,
        flags.null_flag_counts,
        flags.order_flag_reconciliation,
        flags.stored_flag_audit,
        profile.staging_column_profile,
        profile.repeated_line_impact,
        samples.table_previews,
        samples.audit_sample,
        uploads.upload_audit,
    ),
    "streams": (
        unattended.uploads_to_target_report,
        kpis.scheduled_kpi_refresh,
        kpis.stream_uploads_to_kpi,
        order_fact.stream_order_fact_upsert,
        feed.stream_line_dedup,
        feed.stream_load_monitor,
        alerts.stream_target_alerts,
        matching.stream_order_line_match,
        outbox.monthly_report_outbox,
    ),
    "analytics": (
        summaries.approx_distinct_rollup,
        summaries.approx_shortfall_quantiles,
        summaries.frequent_short_pairs,
        shortages.co_shorted_products,
        shortages.shortage_incidents,
        drift.otif_drift_alarms,
        effects.customer_product_effects,
        segments.customer_service_segments,
        root_causes.otif_root_causes,
        outlook.otif_forecast,
        demand.product_demand_forecast,
        demand.product_demand_errors,
        lateness.late_delivery_risk,
        lateness.late_delivery_risk_quality,
    ),
}

JOBS_BY_NAME = {job.__name__: job for jobs in JOBS.values() for job in jobs}
