"""Runnable jobs: each takes a session and the folder (or table root) that
holds the loyalty tables, opens the model and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
wrap take DataFrames and parameters and know nothing about paths.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from loyalspark.operators import (
    ageing, campaigns, churn, identity, ledger, measures, members, periods, products, quality, queries, service,
    stores, text, tiers, views,
)
from loyalspark.plans import publish
from loyalspark.sources import changes, governance, history, ingest, summaries
from loyalspark.streaming import live, mirror
from loyalspark.sources.model import load_model

Job = Callable[[SparkSession, str], DataFrame]


def on_tables(op, **params) -> Job:
    """Bind an operator over the model to a (session, table folder) job."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return op(load_model(spark, root), **params)
    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


# Contract views.
member_summary = on_tables(views.member_summary)
transaction_history = on_tables(views.transaction_history)
points_activity = on_tables(views.points_activity)
coupon_activity = on_tables(views.coupon_activity)
store_performance = on_tables(views.store_performance)
product_popularity = on_tables(views.product_popularity)
member_engagement = on_tables(views.member_engagement)
campaign_effectiveness = on_tables(views.campaign_effectiveness)
audit_trail = on_tables(views.audit_trail)
member_latest_balance = on_tables(views.member_latest_balance)
store_sales_returns = on_tables(views.store_sales_returns)
product_net_sales = on_tables(views.product_net_sales)

# Business questions.
tier_member_count = on_tables(queries.tier_member_count)
tier_breakdown = on_tables(queries.tier_breakdown)
top_members_by_spend = on_tables(queries.top_members_by_spend)
recent_enrollments = on_tables(queries.recent_enrollments)
revenue_this_year = on_tables(queries.revenue_this_year)
top_stores = on_tables(queries.top_stores)
channel_comparison = on_tables(queries.channel_comparison)
monthly_revenue = on_tables(queries.monthly_revenue)
category_sales = on_tables(queries.category_sales)
most_returned_products = on_tables(queries.most_returned_products)
points_by_activity = on_tables(queries.points_by_activity)
top_points_holders = on_tables(queries.top_points_holders)
rule_redemption = on_tables(queries.rule_redemption)
top_rules_by_revenue = on_tables(queries.top_rules_by_revenue)
unexpired_coupons = on_tables(queries.unexpired_coupons)
top_engaged_members = on_tables(queries.top_engaged_members)
churn_risk_list = on_tables(queries.churn_risk_list)
spend_by_tier = on_tables(queries.spend_by_tier)
region_activity = on_tables(queries.region_activity)
csr_actions = on_tables(queries.csr_actions)
opt_in_rates = on_tables(queries.opt_in_rates)
top_brands = on_tables(queries.top_brands)
points_trend = on_tables(queries.points_trend)
store_return_rates = on_tables(queries.store_return_rates)
tier_targeted_rules = on_tables(queries.tier_targeted_rules)

# Measures.
measures_membership = on_tables(measures.measures_membership)
measures_revenue = on_tables(measures.measures_revenue)
measures_items = on_tables(measures.measures_items)
measures_stores = on_tables(measures.measures_stores)
measures_coupons = on_tables(measures.measures_coupons)
measures_points = on_tables(measures.measures_points)
measures_service = on_tables(measures.measures_service)
measures_products = on_tables(measures.measures_products)
measures_engine = on_tables(measures.measures_engine)
revenue_by_month = on_tables(measures.revenue_by_month)
measures_via_redemption = on_tables(measures.measures_via_redemption)
drill_down_geography = on_tables(measures.drill_down_geography)
drill_down_product = on_tables(measures.drill_down_product)
drill_down_calendar = on_tables(measures.drill_down_calendar)
calculated_columns = on_tables(measures.calculated_columns)
coupon_calculated_columns = on_tables(measures.coupon_calculated_columns)
year_to_date_revenue = on_tables(measures.year_to_date_revenue)
revenue_with_methodology = on_tables(measures.revenue_with_methodology)

# Analyses.
program_overview = on_tables(members.program_overview)
member_kpis = on_tables(members.member_kpis)
enrollment_trend = on_tables(members.enrollment_trend)
recency_bands = on_tables(members.recency_bands)
liability_by_tier = on_tables(members.liability_by_tier)
balance_histogram = on_tables(members.balance_histogram)
points_flow = on_tables(members.points_flow)
opt_in_overlap = on_tables(members.opt_in_overlap)
retention_rate = on_tables(members.retention_rate)
member_leaderboard = on_tables(members.member_leaderboard)
member_lookup = on_tables(members.member_lookup)
spend_decline = on_tables(members.spend_decline)
cohort_activity = on_tables(members.cohort_activity)
reactivations = on_tables(members.reactivations)
region_scorecard = on_tables(stores.region_scorecard)
store_benchmark = on_tables(stores.store_benchmark)
channel_mix = on_tables(stores.channel_mix)
weekday_profile = on_tables(stores.weekday_profile)
transaction_trend = on_tables(stores.transaction_trend)
product_kpis = on_tables(products.product_kpis)
revenue_concentration = on_tables(products.revenue_concentration)
buyer_penetration = on_tables(products.buyer_penetration)
bonus_revenue_share = on_tables(products.bonus_revenue_share)
period_change = on_tables(products.period_change)
declining_streaks = on_tables(products.declining_streaks)
basket_profile = on_tables(products.basket_profile)
category_affinity = on_tables(products.category_affinity)
campaign_funnel = on_tables(campaigns.campaign_funnel)
campaign_roi = on_tables(campaigns.campaign_roi)
coupon_liability = on_tables(campaigns.coupon_liability)
time_to_redemption = on_tables(campaigns.time_to_redemption)
redemption_attribution = on_tables(campaigns.redemption_attribution)
coupon_redemption_windows = on_tables(campaigns.coupon_redemption_windows)
csr_leaderboard = on_tables(service.csr_leaderboard)
service_mix = on_tables(service.service_mix)
points_adjustments = on_tables(service.points_adjustments)
service_transitions = on_tables(service.service_transitions)
status_change_leaderboard = on_tables(service.status_change_leaderboard)
store_cohort_activity = on_tables(stores.store_cohort_activity)

# Ledger, promotion and sampling rules.
tag_bonus_windows = on_tables(ledger.tag_bonus_windows)
points_accrual_run = on_tables(ledger.points_accrual_run)
running_balance = on_tables(ledger.running_balance)
points_reconciliation_by_member = on_tables(ledger.points_reconciliation_by_member)
eligible_audience = on_tables(ledger.eligible_audience)
coupon_state = on_tables(ledger.coupon_state)
tier_qualification_run = on_tables(ledger.tier_qualification_run)
points_expiry_run = on_tables(ledger.points_expiry_run)
line_points = on_tables(ledger.line_points)
weighted_sample = on_tables(ledger.weighted_sample)
seasonal_sample = on_tables(ledger.seasonal_sample)

# Data quality.
dq_census = on_tables(quality.dq_census)
dq_distribution = on_tables(quality.dq_distribution)
dq_variance = on_tables(quality.dq_variance)
dq_tier_behaviour = on_tables(quality.dq_tier_behaviour)
dq_recency = on_tables(quality.dq_recency)
quality_diagnostics = on_tables(quality.quality_diagnostics)
quality_scorecard_run = on_tables(quality.quality_scorecard_run)
reconcile_totals = on_tables(quality.reconcile_totals)

# Sources, change data and governance.
publish_contract_views = on_tables(publish.publish_contract_views)
member_mirror_batch = on_tables(changes.member_mirror_batch)
member_snapshot_diff = on_tables(changes.member_snapshot_diff)
conform_member_source = on_tables(changes.conform_member_source)
schema_evolution_append = on_tables(changes.schema_evolution_append)
member_erasure = on_tables(governance.member_erasure)
pii_masked_export = on_tables(governance.pii_masked_export)
region_restricted_history = on_tables(governance.region_restricted_history)


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the ten raw loyalty tables under ``root`` into catalog tables."""
    return ingest.ingest_raw_tables(spark, root)


# Streams (run to the end of the available feed, then return the result).
member_mirror_stream = mirror.member_mirror_stream
live_transaction_kpis = live.live_transaction_kpis
live_points_balances = live.live_points_balances

# Text.
question_routing = on_tables(text.question_routing)
answer_methodology_split = on_tables(text.answer_methodology_split)
question_term_tagging = on_tables(text.question_term_tagging)
canonicalize_values = on_tables(text.canonicalize_values)

# Member versions, people and records.
member_history_build = on_tables(history.member_history_build)
tier_migration = on_tables(history.tier_migration)
sales_by_tier_held = on_tables(tiers.sales_by_tier_held)
points_ageing = on_tables(ageing.points_ageing)
member_identity_groups = on_tables(identity.member_identity_groups)
member_access_request = on_tables(governance.member_access_request)
member_churn_scores = on_tables(churn.member_churn_scores)

# Figures by period, and other breakdowns.
store_sales_refresh = on_tables(summaries.store_sales_refresh)
region_to_date = on_tables(periods.region_to_date)
points_liability_rollforward = on_tables(periods.points_liability_rollforward)
quarterly_revenue_change = on_tables(periods.quarterly_revenue_change)
quarterly_business_review = on_tables(periods.quarterly_business_review)
bonus_window_lift = on_tables(periods.bonus_window_lift)
assistant_service_levels = on_tables(service.assistant_service_levels)
campaign_funnel_breakdown = on_tables(campaigns.campaign_funnel_breakdown)
coupon_basket_lift = on_tables(campaigns.coupon_basket_lift)
