"""Which members are about to go quiet, learned from how members behaved before.

Features of a member come only from transactions up to a cut-off and from the
member table. The model is fitted at an earlier cut-off, whose outcome is known
by the later one, so no score depends on anything after its cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.functions.columns import DEFAULT_AS_OF, is_purchase, tier_rank
from loyalspark.sources.model import Model

QUIET_DAYS = 180
FEATURES = ["recency", "log_recent", "log_half_year", "log_all", "rhythm", "value", "tenure", "tier_rank", "email", "sms"]


def member_features(m: Model, cut_off: dt.date, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Members with a transaction in the ``quiet_days`` up to ``cut_off``, with
    their behaviour until then."""
    seen = m.transactions_where(F.col("transaction_date") <= F.lit(cut_off)).where("member_id is not null")
    age = F.datediff(F.lit(cut_off), "transaction_date")
    # Partial sums by member keep hot accounts from piling up in one task.
    use = seen.groupBy("member_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("tenure"), F.count(F.lit(1)).alias("n"),
        F.count_if(age <= 60).alias("recent"), F.count_if(age <= quiet_days).alias("half_year"),
        F.avg(F.when(is_purchase(), F.col("total").cast("double"))).alias("spend")).where(F.col("recency") <= quiet_days)

    def log(c: str):
        return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))

    known = m.members.select("member_id", F.coalesce(tier_rank(F.col("tier")), F.lit(0)).cast("double").alias("tier_rank"),
                             F.coalesce("opt_in_email", F.lit(False)).cast("double").alias("email"),
                             F.coalesce("opt_in_sms", F.lit(False)).cast("double").alias("sms"))
    # How long the member has been away, measured in their usual gaps.
    gap = (F.col("tenure") - F.col("recency") + 30) / F.col("n")
    return use.join(known, "member_id").select(
        "member_id", F.col("recency").cast("double").alias("recency"), log("recent").alias("log_recent"),
        log("half_year").alias("log_half_year"), log("n").alias("log_all"), F.log1p(F.col("recency") / gap).alias("rhythm"),
        F.coalesce(log("spend"), F.lit(0.0)).alias("value"), log("tenure").alias("tenure"), "tier_rank", "email", "sms")


def with_outcome(features: DataFrame, m: Model, cut_off: dt.date, until: dt.date) -> DataFrame:
    """``churned``: no transaction after ``cut_off`` and up to ``until``."""
    later = (F.col("transaction_date") > F.lit(cut_off)) & (F.col("transaction_date") <= F.lit(until))
    back = m.raw("loyalty_transactions").where(later).select("member_id", F.lit(False).alias("gone")).distinct()
    return features.join(back, "member_id", "left").withColumn("churned", F.coalesce("gone", F.lit(True))).drop("gone")


def member_churn_scores(m: Model, as_of: dt.date = DEFAULT_AS_OF, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The learned probability that each recently active member stays away for
    ``quiet_days``, and whether they did until ``as_of``. Without past members
    of both kinds to learn from, every probability is their share of churn, or
    one half without any."""
    cut_off = as_of - dt.timedelta(days=quiet_days)
    past = cut_off - dt.timedelta(days=quiet_days)
    scored = with_outcome(member_features(m, cut_off, quiet_days), m, cut_off, as_of)
    learned = with_outcome(member_features(m, past, quiet_days), m, past, cut_off).withColumn(
        "label", F.col("churned").cast("double"))
    kinds = learned.agg(F.avg("label")).first()[0]
    if kinds in (None, 0.0, 1.0):
        return scored.select("member_id", F.lit(0.5 if kinds is None else kinds).alias("churn_probability"), "churned")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                             StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                             LogisticRegression(regParam=0.01)]).fit(learned)
    return model.transform(scored).select(
        "member_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
