"""Publishing the contract views under stable names and verifying them.

All row counts (views and their driving tables) are evaluated in one Spark
job as a union of one-row aggregates; column checks read only schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalspark.functions.columns import DEFAULT_AS_OF
from loyalspark.operators import views
from loyalspark.sources.model import Model

# Column names, in order, that each published view promises.
VIEW_COLUMNS = {
    "member_summary": ["member_id", "first_name", "last_name", "full_name", "email", "phone", "enrollment_date",
                       "enrollment_source", "member_status", "tier", "opt_in_email", "opt_in_sms", "diy_account_id",
                       "current_points_balance", "lifetime_points_earned", "lifetime_points_redeemed",
                       "total_transactions", "total_spend", "first_purchase_date", "last_purchase_date", "created_at",
                       "updated_at"],
    "transaction_history": ["transaction_id", "member_id", "member_name", "member_tier", "store_id", "store_name",
                            "store_city", "store_state", "store_region", "transaction_date", "transaction_type",
                            "subtotal", "tax", "total", "item_count", "channel", "order_id", "created_at"],
    "points_activity": ["point_id", "member_id", "member_name", "member_tier", "activity_date", "activity_type",
                        "points_amount", "balance_after", "source", "reference_id", "description", "created_at"],
    "coupon_activity": ["coupon_id", "coupon_code", "member_id", "member_name", "member_tier", "rule_name",
                        "campaign_name", "rule_description", "issued_date", "expiry_date", "status", "redeemed_date",
                        "redeemed_transaction_id", "discount_type", "discount_value", "source_system", "min_purchase",
                        "target_tier", "created_at"],
    "store_performance": ["store_id", "store_name", "city", "state", "zip_code", "region", "store_type",
                          "opened_date", "total_transactions", "purchase_count", "return_count", "total_revenue",
                          "avg_transaction_value", "unique_members", "first_transaction_date",
                          "last_transaction_date"],
    "product_popularity": ["sku", "product_name", "category", "subcategory", "brand", "list_price",
                           "is_bonus_eligible", "is_skip_sku", "units_sold", "total_revenue", "units_returned",
                           "return_rate_pct", "transaction_count", "unique_buyers"],
    "member_engagement": ["member_id", "full_name", "tier", "member_status", "enrollment_date", "transaction_count",
                          "total_spend", "avg_spend_per_transaction", "last_purchase_date", "days_since_last_purchase",
                          "total_points_earned", "total_points_redeemed", "points_balance", "points_earn_rate",
                          "coupons_issued", "coupons_redeemed", "coupon_redemption_rate_pct", "preferred_channel"],
    "campaign_effectiveness": ["rule_id", "rule_name", "campaign_name", "description", "discount_type",
                               "discount_value", "min_purchase", "valid_days", "is_active", "target_tier",
                               "total_issued", "total_redeemed", "total_expired", "total_voided",
                               "redemption_rate_pct", "revenue_from_redeemed_transactions",
                               "avg_transaction_value_at_redemption", "created_at"],
    "audit_trail": ["activity_id", "csr_id", "csr_name", "csr_department", "member_id", "member_name", "member_tier",
                    "activity_type", "activity_date", "details", "created_at"],
    "member_latest_balance": ["member_id", "first_name", "last_name", "email", "tier", "member_status",
                              "enrollment_date", "latest_balance", "latest_activity_date"],
    "store_sales_returns": ["store_id", "store_name", "region", "sales", "returns_value", "net_sales"],
    "product_net_sales": ["sku", "product_name", "category", "line_count", "net_quantity", "net_revenue"],
}

# Published columns that are not text, by the family of their type.
COLUMN_FAMILIES = {
    "integral": {"member_id", "transaction_id", "store_id", "point_id", "coupon_id", "redeemed_transaction_id", "rule_id",
                 "activity_id", "current_points_balance", "lifetime_points_earned", "lifetime_points_redeemed",
                 "total_transactions", "item_count", "points_amount", "balance_after", "purchase_count", "return_count",
                 "unique_members", "units_sold", "units_returned", "transaction_count", "unique_buyers",
                 "days_since_last_purchase", "total_points_earned", "total_points_redeemed", "points_balance",
                 "coupons_issued", "coupons_redeemed", "valid_days", "total_issued", "total_redeemed", "total_expired",
                 "total_voided", "csr_id", "latest_balance", "line_count", "net_quantity"},
    "decimal": {"total_spend", "subtotal", "tax", "total", "discount_value", "min_purchase", "total_revenue", "list_price",
                "revenue_from_redeemed_transactions", "sales", "returns_value", "net_sales", "net_revenue"},
    "fractional": {"avg_transaction_value", "return_rate_pct", "avg_spend_per_transaction", "points_earn_rate",
                   "coupon_redemption_rate_pct", "redemption_rate_pct", "avg_transaction_value_at_redemption"},
    "BooleanType": {"opt_in_email", "opt_in_sms", "is_bonus_eligible", "is_skip_sku", "is_active"},
    "DateType": {"enrollment_date", "first_purchase_date", "last_purchase_date", "transaction_date", "activity_date",
                 "issued_date", "expiry_date", "redeemed_date", "opened_date", "first_transaction_date",
                 "last_transaction_date", "latest_activity_date"},
    "TimestampType": {"created_at", "updated_at"},
}

# Driving table of each view (its source_rows are that table's distinct rows).
DRIVING_TABLE = {
    "member_summary": "loyalty_members", "transaction_history": "loyalty_transactions",
    "points_activity": "member_points", "coupon_activity": "coupons", "store_performance": "stores",
    "product_popularity": "sku_reference", "member_engagement": "loyalty_members",
    "campaign_effectiveness": "coupon_rules", "audit_trail": "csr_activities",
    "member_latest_balance": "loyalty_members", "store_sales_returns": "stores", "product_net_sales": "sku_reference",
}


def _family(t: T.DataType) -> str:
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integral"
    if isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "fractional" if not isinstance(t, T.DecimalType) else "decimal"
    return type(t).__name__


def column_family(name: str) -> str:
    """The family of types that a published column of this name promises:
    a name means the same in every view, and is text unless listed."""
    return next((family for family, names in COLUMN_FAMILIES.items() if name in names), "StringType")


def publish_views(m: Model, as_of=DEFAULT_AS_OF, prefix: str = "") -> dict[str, DataFrame]:
    """Create or replace the twelve views as session views named after each
    contract (optionally prefixed) and return them."""
    out = {}
    for name, fn in views.CONTRACT_VIEWS.items():
        df = fn(m, as_of) if name == "member_engagement" else fn(m)
        df.createOrReplaceTempView(prefix + name)
        out[name] = df
    return out


def verify_views(m: Model, published: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """One row per view: rows, columns, whether the columns keep the contract
    (names in order; a wider type of the same family passes), whether it has
    rows, and the distinct-row count of its driving table."""
    spark = m.spark
    counts = None
    for name in published:
        v = spark.table(prefix + name)
        part = (v.agg(F.count(F.lit(1)).alias("row_count")).withColumn("view_name", F.lit(name))
                .withColumn("source_rows", m.raw(DRIVING_TABLE[name]).distinct().agg(F.count(F.lit(1))).scalar()))
        counts = part if counts is None else counts.unionByName(part)
    meta = []
    for name in published:
        schema = spark.table(prefix + name).schema
        names_ok = schema.fieldNames() == VIEW_COLUMNS[name]
        types_ok = all(_family(f.dataType) == column_family(f.name) for f in schema.fields)
        meta.append((name, len(schema.fields), bool(names_ok and types_ok)))
    meta_df = spark.createDataFrame(meta, "view_name string, column_count int, columns_ok boolean")
    j = counts.join(meta_df, "view_name")
    return j.select("view_name", "row_count", "column_count", "columns_ok", (F.col("row_count") > 0).alias("has_rows"),
                    "source_rows")


def publish_contract_views(m: Model, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the twelve views under stable names and verify each one."""
    return verify_views(m, publish_views(m, as_of))
