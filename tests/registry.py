"""Queries that have a DuckDB statement of their result, for the comparison tests."""

from unitecon import jobs
from unitecon.plans import (
    acquisition, attribution, daily_facts, engagement, finance, ingest, paid_subscriptions, referral_chains, referrals, report, revenue,
    subscriptions, usage,
)
from unitecon.streaming import jobs as stream_jobs

CHECKED = {
    "clean_user_sources": (jobs.clean_user_sources, attribution.CLEAN_USER_SOURCES_SQL),
    "users_by_source": (jobs.users_by_source, attribution.USERS_BY_SOURCE_SQL),
    "source_list": (jobs.source_list, attribution.SOURCE_LIST_SQL),
    "source_label_audit": (jobs.source_label_audit, attribution.SOURCE_LABEL_AUDIT_SQL),
    "unlisted_user_facts": (jobs.unlisted_user_facts, attribution.UNLISTED_USER_FACTS_SQL),
    "subscription_actions": (jobs.subscription_actions, usage.SUBSCRIPTION_ACTIONS_SQL),
    "subscription_frequency": (jobs.subscription_frequency, usage.SUBSCRIPTION_FREQUENCY_SQL),
    "actions_per_user": (jobs.actions_per_user, usage.ACTIONS_PER_USER_SQL),
    "actions_per_subscription": (jobs.actions_per_subscription, usage.ACTIONS_PER_SUBSCRIPTION_SQL),
    "free_quota_usage": (jobs.free_quota_usage, usage.FREE_QUOTA_USAGE_SQL),
    "action_costs": (jobs.action_costs, usage.ACTION_COSTS_SQL),
    "free_tier_api_cost": (jobs.free_tier_api_cost, usage.FREE_TIER_API_COST_SQL),
    "free_period_usage": (jobs.free_period_usage, usage.FREE_PERIOD_USAGE_SQL),
    "payments_in_usd": (jobs.payments_in_usd, revenue.PAYMENTS_IN_USD_SQL),
    "revenue_by_source": (jobs.revenue_by_source, revenue.REVENUE_BY_SOURCE_SQL),
    "revenue_by_source_month": (jobs.revenue_by_source_month, revenue.REVENUE_BY_SOURCE_MONTH_SQL),
    "cohort_revenue_by_source": (jobs.cohort_revenue_by_source, revenue.COHORT_REVENUE_BY_SOURCE_SQL),
    "payback_by_source": (jobs.payback_by_source, revenue.PAYBACK_BY_SOURCE_SQL),
    "income_by_currency": (jobs.income_by_currency, revenue.INCOME_BY_CURRENCY_SQL),
    "package_price_by_source": (jobs.package_price_by_source, revenue.PACKAGE_PRICE_BY_SOURCE_SQL),
    "arpu_by_source": (jobs.arpu_by_source, revenue.ARPU_BY_SOURCE_SQL),
    "margin_by_source": (jobs.margin_by_source, report.MARGIN_BY_SOURCE_SQL),
    "campaign_spend": (jobs.campaign_spend, acquisition.CAMPAIGN_SPEND_SQL),
    "acquisition_cost": (jobs.acquisition_cost, acquisition.ACQUISITION_COST_SQL),
    "cac_by_source": (jobs.cac_by_source, acquisition.CAC_BY_SOURCE_SQL),
    "campaign_roi": (jobs.campaign_roi, acquisition.CAMPAIGN_ROI_SQL),
    "unmatched_campaign_spend": (jobs.unmatched_campaign_spend, acquisition.UNMATCHED_CAMPAIGN_SPEND_SQL),
    "referral_links_created": (jobs.referral_links_created, referrals.REFERRAL_LINKS_CREATED_SQL),
    "successful_referrals": (jobs.successful_referrals, referrals.SUCCESSFUL_REFERRALS_SQL),
    "successful_referrers": (jobs.successful_referrers, referrals.SUCCESSFUL_REFERRERS_SQL),
    "referral_funnel": (jobs.referral_funnel, referrals.REFERRAL_FUNNEL_SQL),
    "referral_conversion_by_link": (jobs.referral_conversion_by_link, referrals.REFERRAL_CONVERSION_BY_LINK_SQL),
    "scan_lookups": (jobs.scan_lookups, report.SCAN_LOOKUPS_SQL),
    "source_metrics": (jobs.source_metrics, report.SOURCE_METRICS_SQL),
    "metric_defaults": (jobs.metric_defaults, report.METRIC_DEFAULTS_SQL),
    "source_detail": (jobs.source_detail, report.SOURCE_DETAIL_SQL),
    "acquisition_efficiency": (jobs.acquisition_efficiency, report.ACQUISITION_EFFICIENCY_SQL),
    "lifetime_value": (jobs.lifetime_value, report.LIFETIME_VALUE_SQL),
    "lifetime_value_from_data": (jobs.lifetime_value_from_data, report.LIFETIME_VALUE_FROM_DATA_SQL),
    "snapshot_metrics": (jobs.snapshot_metrics, report.LIFETIME_VALUE_SQL),
    "daily_active_users": (jobs.daily_active_users, engagement.DAILY_ACTIVE_USERS_SQL),
    "weekly_active_users": (jobs.weekly_active_users, engagement.WEEKLY_ACTIVE_USERS_SQL),
    "monthly_active_users": (jobs.monthly_active_users, engagement.MONTHLY_ACTIVE_USERS_SQL),
    "weekly_cohort_retention": (jobs.weekly_cohort_retention, engagement.WEEKLY_COHORT_RETENTION_SQL),
    "monthly_cohort_retention": (jobs.monthly_cohort_retention, engagement.MONTHLY_COHORT_RETENTION_SQL),
    "payer_conversion_by_cohort": (jobs.payer_conversion_by_cohort, engagement.PAYER_CONVERSION_BY_COHORT_SQL),
    "api_cost_by_day": (jobs.api_cost_by_day, finance.API_COST_BY_DAY_SQL),
    "daily_finance": (jobs.daily_finance, finance.DAILY_FINANCE_SQL),
    "top_cost_users": (jobs.top_cost_users, finance.TOP_COST_USERS_SQL),
    "late_action_rows": (jobs.late_action_rows, finance.LATE_ACTION_ROWS_SQL),
    "user_unit_economics": (jobs.user_unit_economics, finance.USER_UNIT_ECONOMICS_SQL),
    "active_subscribers_by_day": (jobs.active_subscribers_by_day, subscriptions.ACTIVE_SUBSCRIBERS_BY_DAY_SQL),
    "subscription_overlaps": (jobs.subscription_overlaps, subscriptions.SUBSCRIPTION_OVERLAPS_SQL),
    "paid_renewal_rate": (jobs.paid_renewal_rate, subscriptions.PAID_RENEWAL_RATE_SQL),
    "free_to_paid_conversion": (jobs.free_to_paid_conversion, subscriptions.FREE_TO_PAID_CONVERSION_SQL),
    "reconcile_subscription_payments": (jobs.reconcile_subscription_payments, paid_subscriptions.RECONCILE_SQL),
    "paid_subscriber_flow": (jobs.paid_subscriber_flow, paid_subscriptions.SUBSCRIBER_FLOW_SQL),
    "daily_source_facts": (jobs.daily_source_facts, daily_facts.DAILY_SOURCE_FACTS_SQL),
    "scan_tables": (jobs.scan_tables, ingest.SCAN_TABLES_SQL),
    "ingest_income_ledger": (jobs.ingest_income_ledger, ingest.INGEST_INCOME_LEDGER_SQL),
    "ingest_user_subscriptions": (jobs.ingest_user_subscriptions, ingest.INGEST_USER_SUBSCRIPTIONS_SQL),
    "ingest_referrals": (jobs.ingest_referrals, ingest.INGEST_REFERRALS_SQL),
    "ingest_paid_actions": (stream_jobs.ingest_paid_actions, stream_jobs.INGEST_PAID_ACTIONS_SQL),
    "streaming_daily_active_users": (stream_jobs.streaming_daily_active_users, engagement.DAILY_ACTIVE_USERS_SQL),
    "streaming_api_cost_by_hour": (stream_jobs.streaming_api_cost_by_hour, stream_jobs.STREAMING_API_COST_BY_HOUR_SQL),
    "streaming_revenue_by_source": (stream_jobs.streaming_revenue_by_source, revenue.REVENUE_BY_SOURCE_SQL),
    "referral_root_source": (jobs.referral_root_source, referral_chains.REFERRAL_ROOT_SOURCE_SQL),
    "referral_tree_size": (jobs.referral_tree_size, referral_chains.REFERRAL_TREE_SIZE_SQL),
}
