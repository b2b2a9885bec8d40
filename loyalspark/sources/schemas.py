"""Declared schemas of the loyalty tables: the single source for readers,
contract checks and data-quality checks. Money is decimal(18,2), business
dates are dates, audit times are timestamps."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType(), T.BooleanType()

STORES = _schema(
    ("store_id", I, False), ("store_name", S, False), ("city", S, True), ("state", S, True),
    ("zip_code", S, True), ("region", S, True), ("store_type", S, True), ("opened_date", D, True))

SKU_REFERENCE = _schema(
    ("sku", S, False), ("product_name", S, True), ("category", S, True), ("subcategory", S, True),
    ("brand", S, True), ("unit_price", MONEY, True), ("is_bonus_eligible", B, True),
    ("is_skip_sku", B, True), ("created_at", TS, True))

LOYALTY_MEMBERS = _schema(
    ("member_id", L, False), ("first_name", S, True), ("last_name", S, True), ("email", S, True),
    ("phone", S, True), ("enrollment_date", D, True), ("enrollment_source", S, True),
    ("member_status", S, True), ("tier", S, True), ("opt_in_email", B, True), ("opt_in_sms", B, True),
    ("diy_account_id", S, True), ("created_at", TS, True), ("updated_at", TS, True))

LOYALTY_TRANSACTIONS = _schema(
    ("transaction_id", L, False), ("member_id", L, True), ("store_id", I, True),
    ("transaction_date", D, True), ("transaction_type", S, True), ("subtotal", MONEY, True),
    ("tax", MONEY, True), ("total", MONEY, True), ("item_count", I, True), ("channel", S, True),
    ("order_id", S, True), ("created_at", TS, True))

TRANSACTION_ITEMS = _schema(
    ("item_id", L, False), ("transaction_id", L, True), ("sku", S, True), ("product_name", S, True),
    ("category", S, True), ("quantity", I, True), ("unit_price", MONEY, True),
    ("line_total", MONEY, True), ("is_return", B, True))

MEMBER_POINTS = _schema(
    ("point_id", L, False), ("member_id", L, True), ("activity_date", D, True),
    ("activity_type", S, True), ("points_amount", I, True), ("balance_after", I, True),
    ("source", S, True), ("reference_id", S, True), ("description", S, True), ("created_at", TS, True))

COUPON_RULES = _schema(
    ("rule_id", L, False), ("rule_name", S, True), ("description", S, True), ("discount_type", S, True),
    ("discount_value", MONEY, True), ("min_purchase", MONEY, True), ("valid_days", I, True),
    ("is_active", B, True), ("target_tier", S, True), ("campaign_name", S, True), ("created_at", TS, True))

COUPONS = _schema(
    ("coupon_id", L, False), ("coupon_code", S, True), ("coupon_rule_id", L, True), ("member_id", L, True),
    ("issued_date", D, True), ("expiry_date", D, True), ("status", S, True), ("redeemed_date", D, True),
    ("redeemed_transaction_id", L, True), ("discount_type", S, True), ("discount_value", MONEY, True),
    ("source_system", S, True), ("created_at", TS, True))

CSR = _schema(
    ("csr_id", L, False), ("csr_name", S, True), ("csr_email", S, True), ("department", S, True),
    ("is_active", B, True), ("created_at", TS, True))

CSR_ACTIVITIES = _schema(
    ("activity_id", L, False), ("csr_id", L, True), ("member_id", L, True), ("activity_type", S, True),
    ("activity_date", D, True), ("details", S, True), ("created_at", TS, True))

MEMBER_CHANGES = _schema(
    ("change_seq", L, False), ("op", S, False), ("member_id", L, False), ("source_ts", TS, False),
    ("arrived_at", TS, False), ("first_name", S, True), ("last_name", S, True), ("email", S, True),
    ("phone", S, True), ("member_status", S, True), ("tier", S, True), ("opt_in_email", B, True),
    ("opt_in_sms", B, True), ("referral_code", S, True))

QUESTION_LOG = _schema(
    ("question_id", L, False), ("asked_at", TS, False), ("surface", S, True), ("question", S, False),
    ("answer_md", S, True), ("latency_ms", L, True))

# The ten tables of the relational model, in load order.
CORE_TABLES: dict[str, T.StructType] = {
    "stores": STORES,
    "sku_reference": SKU_REFERENCE,
    "loyalty_members": LOYALTY_MEMBERS,
    "loyalty_transactions": LOYALTY_TRANSACTIONS,
    "transaction_items": TRANSACTION_ITEMS,
    "member_points": MEMBER_POINTS,
    "coupon_rules": COUPON_RULES,
    "coupons": COUPONS,
    "csr": CSR,
    "csr_activities": CSR_ACTIVITIES,
}

FEED_TABLES: dict[str, T.StructType] = {
    "member_changes": MEMBER_CHANGES,
    "question_log": QUESTION_LOG,
}

ALL_TABLES: dict[str, T.StructType] = {**CORE_TABLES, **FEED_TABLES}

# Key column of each table; tables whose key may repeat hold exact copies
# under a repeated key, so de-duplicating on the key equals de-duplicating rows.
KEYS = {
    "stores": "store_id", "sku_reference": "sku", "loyalty_members": "member_id",
    "loyalty_transactions": "transaction_id", "transaction_items": "item_id",
    "member_points": "point_id", "coupon_rules": "rule_id", "coupons": "coupon_id",
    "csr": "csr_id", "csr_activities": "activity_id", "member_changes": "change_seq",
    "question_log": "question_id",
}
