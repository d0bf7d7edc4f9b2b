"""What new users, free offers and referral rewards cost, from the detailed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions import month_start, ratio
from unitecon.functions.columns import MONEY
from unitecon.operators.totals import with_total
from unitecon.settings import DEFAULTS, Settings


def cac_by_source_month(pairs: DataFrame, campaigns: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Advertising spend, new users and cost per new user by month, per source and in total.

    A user is new to a source in the month of its first row there, and new in total in
    the month of the user's first row anywhere.  Spend that matches no source is left out.
    """
    total = F.lit(settings.total_label).alias("source")
    users = pairs.select("source", month_start("first_seen").alias("month_start"), F.lit(1).alias("new"))
    firsts = pairs.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"))
    anywhere = firsts.select(total, month_start("first_seen").alias("month_start"), F.lit(1).alias("new"))
    # Every month of a source has a total, even if its users are new only to that source.
    months = users.select(total, "month_start", F.lit(None).cast("int").alias("new"))
    new = users.unionByName(anywhere).unionByName(months).where("month_start IS NOT NULL").groupBy("source", "month_start").agg(F.count("new").alias("new_users"))

    entries = campaigns.join(pairs.select(F.col("source").alias("campain_name")).distinct(), "campain_name", "left_semi")
    entries = entries.select(F.col("campain_name").alias("source"), month_start("spend_date").alias("month_start"), F.col("total_cost").cast(MONEY).alias("_cost"))
    spend = with_total(entries.where("month_start IS NOT NULL"), [F.sum("_cost").alias("_spend")], by=["month_start"], settings=settings)

    spent = F.coalesce(F.col("_spend").cast("double"), F.lit(0.0))
    count = F.coalesce("new_users", F.lit(0).cast("long"))
    fixed = (F.col("source") == settings.referral_source) & (F.col("new_users") > 0)
    rows = new.join(spend, ["source", "month_start"], "full").select("source", "month_start", spent.alias("ad_spend_usd"), count.alias("new_users"))
    return rows.withColumn("cac", F.when(fixed, F.lit(settings.referral_reward_cost)).otherwise(ratio("ad_spend_usd", "new_users")))


def free_offer_costs(grants: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Full cost of free packages and gifts, and the mean share of them that is used, per
    source and in total.  Grants shrink to one row per user and kind before the join."""
    used = F.when(F.col("actions_granted") > 0, F.col("actions_used") / F.col("actions_granted"))
    kinds = {"package": "packages", "gift": "gifts"}
    per_user = grants.where(F.col("kind").isin(*kinds)).groupBy("user_id", "kind").agg(
        F.sum(F.col("full_cost_usd").cast(MONEY)).alias("_cost"), F.sum(used.cast(MONEY)).alias("_used"), F.count(used).alias("_n")
    )
    joined = per_user.join(pairs.select("user_id", "source"), "user_id")
    sums = [F.sum(F.when(F.col("kind") == k, F.col(c))).alias(f"{c}_{k}") for k in kinds for c in ("_cost", "_used", "_n")]
    costs = [F.col(f"_cost_{k}").cast("double").alias(f"cost_of_free_{many}_usd") for k, many in kinds.items()]
    rates = [ratio(f"_used_{k}", f"_n_{k}").alias(f"avg_pct_spent_from_{k}") for k in kinds]
    summed = with_total(joined, [*sums, F.count("*").alias("_rows")], settings=settings)
    return summed.where("_rows > 0").select("source", *costs, *rates)  # no grants, no total


def referral_reward_cost(rewards: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row: what rewards for users of the referral source cost, in all and per user."""
    users = pairs.where(F.col("source") == settings.referral_source).select(F.col("user_id").alias("invited_user_id"), F.lit(True).alias("_referred"))
    per_user = rewards.groupBy("invited_user_id").agg(F.count("*").alias("_n"), F.sum(F.col("cost_usd").cast(MONEY)).alias("_cost"))
    rows = users.join(per_user, "invited_user_id", "full")

    def cost(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_cost"))).cast("double"), F.lit(0.0))

    summed = rows.agg(
        F.count("_referred").alias("referred_users"),
        F.coalesce(F.sum(F.when(F.col("_referred"), F.col("_n"))), F.lit(0)).cast("long").alias("rewards"),
        cost(F.col("_referred")).alias("reward_cost_usd"),
        cost(F.col("_referred").isNull()).alias("other_reward_cost_usd"),
    )
    per = ratio("reward_cost_usd", "referred_users").alias("reward_cost_per_user_usd")
    return summed.select("referred_users", "rewards", "reward_cost_usd", per, "other_reward_cost_usd")


def unearned_referral_rewards(rewards: DataFrame, links: DataFrame, attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rewards paid without being earned, each with the first reason that applies."""
    success = attempts.where((F.col("status") == settings.success_status) & F.col("invited_user_id").isNotNull())
    success = success.select("referal_id", "invited_user_id", F.lit(True).alias("_success")).distinct()
    owners = links.where("user_id IS NOT NULL").select("referal_id", "user_id", F.lit(True).alias("_owner")).distinct()
    reason = (
        F.when(F.col("invited_user_id") == F.col("user_id"), "self_referral")
        .when(F.col("_success").isNull(), "no_success")
        .when(F.col("_owner").isNull(), "wrong_user")
    )
    judged = rewards.join(success, ["referal_id", "invited_user_id"], "left").join(owners, ["referal_id", "user_id"], "left").withColumn("reason", reason)
    # Only rewards without a reason so far compete; each invited user earns one.
    nth = F.row_number().over(Window.partitionBy("invited_user_id").orderBy("rewarded_at", "reward_id"))
    repeated = judged.where("reason IS NULL").withColumn("_nth", nth).where("_nth > 1").drop("_nth").withColumn("reason", F.lit("repeated"))
    columns = ["reward_id", "referal_id", "user_id", "invited_user_id", "rewarded_at", "cost_usd", "reason"]
    return judged.where("reason IS NOT NULL").select(*columns).unionByName(repeated.select(*columns))
