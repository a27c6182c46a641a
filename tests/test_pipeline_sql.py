"""Every job agrees with its plain-SQL restatement on the sample feeds and on the odd copy
(NULLs, repeated rows, repeated keys)."""

import os

import pytest

from funnelcast.operators import audit_sql, duckdb_sql
from funnelcast.plans import analytics, audits, funnel, streams, upserts
from funnelcast.plans.settings import job_config

from .compare import assert_same, duck_for

JOBS = {
    **{n: getattr(funnel, n) for n in [
        "extract_event_fields", "install_sequence", "daily_installs", "daily_app_clicks", "daily_web_visits",
        "daily_traffic", "daily_ad_spend", "traffic_and_spend", "app_bookings", "attributed_bookings",
        "installs_and_bookings", "attribute_events", "web_conversions", "unify_conversions", "order_economics",
        "dedupe_orders", "conversion_revenue", "blend_facts", "allocate_fanout", "funnel_rollup", "label_sources",
        "funnel_report", "install_source_map", "click_source_map", "web_conversion_source_map",
        "web_visit_source_map", "campaign_platform_map",
    ]},
    **{n: getattr(audits, n) for n in [
        "classifier_disagreements", "unclassified_trackers", "source_labels", "attribution_status_summary",
        "reinstall_summary", "first_vs_last_install_source", "install_to_booking_lag", "crm_conflicts",
        "untracked_orders", "conversions_without_order", "commission_by_sphere_month", "rounding_drift_audit",
        "channel_efficiency", "payload_parse_audit", "duplicate_event_audit", "late_event_arrivals",
        "conversion_name_lookalikes", "spend_duplicates", "top_event_devices", "shared_order_ids",
        "daily_event_volume", "crm_status_transitions", "daily_distinct_devices", "cancellation_rate_by_source",
        "sphere_mismatch_audit", "booking_restatement", "order_fanout_audit", "weekly_channel_report",
        "spend_without_traffic",
    ]},
    **{n: getattr(analytics, n) for n in [
        "app_sessions", "app_step_funnel", "install_cohort_retention", "shared_order_device_components",
        "spend_response_model", "first_vs_last_touch_bookings",
    ]},
    **{n: getattr(upserts, n) for n in [
        "first_install_upsert", "crm_order_state_upsert", "clean_app_events", "raw_input_load",
    ]},
    "streaming_daily_app_clicks": streams.streaming_daily_app_clicks,
    "streaming_late_arrivals": streams.streaming_late_arrivals,
    "streaming_app_bookings": streams.streaming_app_bookings,
    "streaming_event_attribution": streams.streaming_event_attribution,
    "streaming_crm_order_state": streams.streaming_crm_order_state,
    "funnel_report_incremental": upserts.funnel_report_incremental,
}
SQL_NAME = {
    "streaming_daily_app_clicks": "daily_app_clicks",
    "streaming_late_arrivals": "late_event_arrivals",
    "streaming_app_bookings": "app_bookings",
    "streaming_event_attribution": "attribute_events",
    "streaming_crm_order_state": "crm_order_state_upsert",
    "funnel_report_incremental": "funnel_report",
}


def sample_dirs():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=sample_dirs(), ids=lambda p: os.path.basename(p))
def sample(request):
    return request.param, duck_for(request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sample, name):
    data_dir, duck = sample
    cfg = job_config(spark)
    statements = {**duckdb_sql.statements_for(cfg), **audit_sql.statements_for(cfg)}
    df = JOBS[name](spark, data_dir)
    assert_same(df, duck, statements[SQL_NAME.get(name, name)])
