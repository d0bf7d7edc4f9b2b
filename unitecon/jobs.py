"""Runnable jobs: each reads the tables of one data folder and returns a result.

Every function here takes ``(spark, data_dir)`` and reads
``<data_dir>/<table>.parquet`` with declared schemas.  Reports also take
``settings``: business constants, a date range, and tables already loaded.  The result is a lazy
DataFrame, except where a job's purpose is to write tables (the dimension,
reports, snapshots and ingest jobs): those write below a fresh folder under the
session's checkpoint folder (or ``output_dir``) and return what they wrote, read
back.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.plans import acquisition as acq
from unitecon.plans import attribution as attr
from unitecon.plans import daily_facts
from unitecon.plans import engagement as eng
from unitecon.plans import finance as fin
from unitecon.plans import ingest as ing
from unitecon.plans import offers as off
from unitecon.plans import paid_subscriptions as paid
from unitecon.plans import propensity
from unitecon.plans import referral_chains as chains
from unitecon.plans import referrals as ref
from unitecon.plans import report as rep
from unitecon.plans import revenue as rev
from unitecon.plans import subscriptions as sub
from unitecon.plans import usage as use
from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.schemas import BASE_TABLES
from unitecon.sources.snapshot import read_version, replace_snapshot, write_snapshot
from unitecon.sources.tables import Tables
from unitecon.sources.workspace import materialize, new_work_dir


class Inputs:
    """The inputs of one data folder and the shared intermediate tables."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, shared: bool = False):
        """``shared``: many branches will read the user-source pairs, so compute
        them once into the checkpoint folder."""
        self.spark = spark
        self.settings = settings
        self.tables = Tables(spark, data_dir, settings)
        self.shared = shared

    @cached_property
    def pairs(self) -> DataFrame:
        pairs = attr.user_source_pairs(self.tables.user_sources, self.settings)
        return materialize(pairs) if self.shared else pairs

    @cached_property
    def plan_actions(self) -> DataFrame:
        """One row per action charged to a subscription plan."""
        return self.tables.unique_where(
            "paid_actions", F.col("withdrawal_type") == self.settings.plan_withdrawal,
            ["user_id", "datetime", "action_type", "withdrawal_type", "cost"],
        )

    @cached_property
    def users(self) -> DataFrame:
        return attr.users_by_source(self.pairs, self.settings)

    @cached_property
    def usd(self) -> DataFrame:
        payments = self.tables.unique_columns(
            "income_ledger",
            ["source_name_user_id", "purpose", "details", "recieved", "recieved_currency", "datetime"],
        )
        return rev.dollar_payments(payments, self.settings)

    @cached_property
    def cohorts(self) -> DataFrame:
        return rev.cohort_grid(self.usd, self.pairs, self.settings)

    @cached_property
    def revenue(self) -> DataFrame:
        return rev.revenue_by_source(self.usd, self.pairs, self.settings)

    @cached_property
    def costs(self) -> DataFrame:
        actions = self.tables.unique_columns("paid_actions", ["user_id", "action_type", "cost"])
        return use.action_costs(actions, self.pairs, self.settings)

    @cached_property
    def acquisition(self) -> DataFrame:
        return acq.acquisition_cost(self.pairs, self.tables.campaigns, self.settings)

    @cached_property
    def frequency(self) -> DataFrame:
        return use.subscription_frequency(self.tables.periods, self.pairs, self.settings)

    @cached_property
    def per_user(self) -> DataFrame:
        usage = use.usage_by_user_tier(self.plan_actions, self.tables.periods, self.settings)
        return use.actions_per_user(usage, self.pairs, self.settings)

    @cached_property
    def per_subscription(self) -> DataFrame:
        return use.actions_per_subscription(self.per_user, self.frequency, self.settings)

    @cached_property
    def free_quota(self) -> DataFrame:
        return use.free_quota_usage(self.per_subscription, self.settings)

    @cached_property
    def successes(self) -> DataFrame:
        return ref.successful_referrals(self.tables.links, self.tables.attempts, self.settings)

    @cached_property
    def funnel(self) -> DataFrame:
        created = ref.referral_links_created(self.tables.links, self.pairs, self.settings)
        referrers = ref.successful_referrers(self.successes, self.pairs, self.settings)
        return ref.referral_funnel(created, referrers)

    @cached_property
    def finance(self) -> DataFrame:
        return rep.finance_lookup(self.tables.assumptions)

    def metrics(self, lookup: DataFrame | None = None, with_free_quota: bool = True) -> DataFrame:
        return rep.source_metrics(
            self.users, self.revenue, self.costs, self.acquisition,
            self.finance if lookup is None else lookup,
            self.free_quota if with_free_quota else None,
        )

    def detail(self, lookup: DataFrame | None = None, with_free_quota: bool = True) -> DataFrame:
        lookup = self.finance if lookup is None else lookup
        defaults = rep.metric_defaults(self.metrics(lookup, with_free_quota), self.settings)
        return rep.source_detail(defaults, lookup, self.funnel)

    def report(self, lookup: DataFrame | None = None) -> DataFrame:
        # A drifted export fails the report even where the plan does not read it.
        for name in (*BASE_TABLES, "source_assumptions"):
            self.tables.raw(name)
        # The report does not show free-quota use, so its interval join is left out.
        efficiency = rep.acquisition_efficiency(self.detail(lookup, with_free_quota=False))
        return rep.lifetime_value(efficiency, self.settings)

    # Data-derived stand-ins for four finance assumptions.
    @cached_property
    def derived_cac(self) -> DataFrame:
        return acq.cac_by_source(self.acquisition, self.users)

    @cached_property
    def derived_margin(self) -> DataFrame:
        return rev.margin_by_source(self.revenue, self.costs)

    @cached_property
    def derived_package_price(self) -> DataFrame:
        return rev.package_price_by_source(self.usd, self.pairs, self.settings)

    @cached_property
    def derived_free_tier_cost(self) -> DataFrame:
        return use.free_tier_api_cost(self.plan_actions, self.tables.periods, self.pairs, self.settings)


def _report_order() -> list:
    return [F.desc("user_tot_number"), F.asc("incoming_type")]


# Attribution ---------------------------------------------------------------

def clean_user_sources(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the user-source dimension table and returns it."""
    out = output_dir or new_work_dir(spark, "clean_user_sources")
    pairs = Inputs(spark, data_dir, settings).pairs.select("user_id", "source", "first_seen")
    version = write_snapshot(pairs, out)
    return spark.read.parquet(version)


def users_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).users


def source_list(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return attr.source_list(Inputs(spark, data_dir, settings).users)


def source_label_audit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = Tables(spark, data_dir, settings)
    return attr.source_label_audit(t.user_sources, t.campaigns, t.assumptions)


def unlisted_user_facts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    t, listed = i.tables, attr.listed_users(i.pairs)
    parts = [
        attr.unlisted_facts(t.actions, "user_id", listed, "paid_actions"),
        attr.unlisted_facts(t.periods, "user_id", listed, "user_subscriptions"),
        attr.unlisted_facts(t.payments, "source_name_user_id", listed, "income_ledger"),
        attr.unlisted_facts(t.links, "user_id", listed, "referral_program"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Plan usage and serving cost ----------------------------------------------

def subscription_actions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return use.subscription_actions(i.plan_actions, i.tables.periods, i.pairs, i.settings)


def subscription_frequency(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).frequency


def actions_per_user(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).per_user


def actions_per_subscription(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).per_subscription


def free_quota_usage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).free_quota


def action_costs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).costs


def free_tier_api_cost(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).derived_free_tier_cost


def free_period_usage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return use.free_period_usage(i.plan_actions, i.tables.periods, i.settings)


# Revenue -------------------------------------------------------------------

def payments_in_usd(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rev.payments_in_usd(Inputs(spark, data_dir, settings).usd)


def revenue_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).revenue


def revenue_by_source_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return rev.revenue_by_source_month(i.usd, i.pairs, i.settings)


def cohort_revenue_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cumulative dollar revenue per user by registration month and months since."""
    return rev.cohort_revenue(Inputs(spark, data_dir, settings).cohorts)


def payback_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Months until each source's users pay back their acquisition cost."""
    i = Inputs(spark, data_dir, settings, shared=True)
    # The referral source's cost is already one per user.
    fixed = F.when(F.col("source") == i.settings.referral_source, F.lit(i.settings.referral_reward_cost)).otherwise(F.col("cac"))
    return rev.payback_by_source(i.cohorts, i.derived_cac.withColumn("cac", fixed))


def income_by_currency(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rev.income_by_currency(Inputs(spark, data_dir, settings).usd)


def package_price_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).derived_package_price


def arpu_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return rev.arpu_by_source(i.users, i.revenue)


def margin_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).derived_margin


# Acquisition ---------------------------------------------------------------

def campaign_spend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return acq.campaign_spend(i.pairs, i.tables.campaigns)


def acquisition_cost(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).acquisition


def cac_by_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).derived_cac


def campaign_roi(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return acq.campaign_roi(i.tables.campaigns, i.pairs, i.usd)


def unmatched_campaign_spend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return acq.unmatched_campaign_spend(i.tables.campaigns, i.pairs)


# Referrals -----------------------------------------------------------------

def referral_links_created(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return ref.referral_links_created(i.tables.links, i.pairs, i.settings)


def successful_referrals(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).successes


def successful_referrers(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return ref.successful_referrers(i.successes, i.pairs, i.settings)


def referral_funnel(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings).funnel


def referral_conversion_by_link(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = Tables(spark, data_dir, settings)
    return ref.referral_conversion_by_link(t.links, t.attempts)


# The lifetime-value report -------------------------------------------------

def scan_lookups(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rep.scan_lookups(Tables(spark, data_dir, settings).assumptions)


def source_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings, shared=True).metrics()


def metric_defaults(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings, shared=True)
    return rep.metric_defaults(i.metrics(), i.settings)


def source_detail(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return Inputs(spark, data_dir, settings, shared=True).detail()


def acquisition_efficiency(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rep.acquisition_efficiency(Inputs(spark, data_dir, settings, shared=True).detail(with_free_quota=False))


def cac_by_source_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Advertising spend and cost per new user by month."""
    i = Inputs(spark, data_dir, settings, shared=True)
    return off.cac_by_source_month(i.pairs, i.tables.campaigns, i.settings)


def free_offer_costs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cost of free packages and gifts, and how much of them is used."""
    i = Inputs(spark, data_dir, settings)
    grants = i.tables.unique_columns("free_grants", ["user_id", "kind", "actions_granted", "actions_used", "full_cost_usd"])
    return off.free_offer_costs(grants, i.pairs, i.settings)


def referral_reward_cost(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What referral rewards cost per user of the referral source."""
    i = Inputs(spark, data_dir, settings)
    return off.referral_reward_cost(i.tables.unique_columns("referral_rewards", ["invited_user_id", "cost_usd"]), i.pairs, i.settings)


def unearned_referral_rewards(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Referral rewards paid without being earned, with the reason."""
    t = Inputs(spark, data_dir, settings).tables
    rewards = t.unique_columns("referral_rewards", ["referal_id", "user_id", "rewarded_at", "invited_user_id", "cost_usd"])
    return off.unearned_referral_rewards(rewards, t.links, t.raw("referral_actions"))


def lifetime_value_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The lifetime-value report as a lazy plan, without writing it."""
    return Inputs(spark, data_dir, settings, shared=True).report()


def lifetime_value(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the lifetime-value report table and returns it, ordered."""
    out = output_dir or new_work_dir(spark, "lifetime_value")
    report = Inputs(spark, data_dir, settings, shared=True).report()
    version = write_snapshot(report, out, _report_order(), single_file=True)
    return read_version(spark, version, report, _report_order())


def lifetime_value_from_data(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The report with cac, margin, package price and free-tier API cost derived
    from the data; writes the four derived lookups and the report."""
    out = output_dir or new_work_dir(spark, "lifetime_value_from_data")
    i = Inputs(spark, data_dir, settings, shared=True)
    # The margin and the report both read these, a row per source each: actions and payments
    # are reduced to them once, with the cost columns that the report shows.
    i.revenue = materialize(i.revenue)
    i.costs = materialize(i.costs.select("source", *[c for c in rep.COSTS if c in rep.REPORT]))
    derived = {
        "cac": i.derived_cac,
        "profit_margin": i.derived_margin,
        "avg_package_price_usd": i.derived_package_price,
        "cost_on_api_free_subscription_usd": i.derived_free_tier_cost,
    }
    written = {}
    for col, table in derived.items():
        written[col] = read_version(spark, write_snapshot(table, f"{out}/{col}", single_file=True), table)
    lookup = rep.lookup_with_overrides(i.users, i.finance, written)
    report = i.report(lookup)
    version = write_snapshot(report, f"{out}/report", _report_order(), single_file=True)
    return read_version(spark, version, report, _report_order())


def refresh_source_assumptions(spark: SparkSession, data_dir: str, output_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the finance assumptions per source, derived from the raw data, and returns them.

    Name the folder in ``settings.loaded["source_assumptions"]`` and the lifetime-value
    report reads this table in place of the one kept by hand.
    """
    out = output_dir or new_work_dir(spark, "source_assumptions")
    i = Inputs(spark, data_dir, settings, shared=True)
    grants = i.tables.unique_columns("free_grants", ["user_id", "kind", "actions_granted", "actions_used", "full_cost_usd"])
    rewards = off.referral_reward_cost(i.tables.unique_columns("referral_rewards", ["invited_user_id", "cost_usd"]), i.pairs, settings)
    derived = [i.derived_margin, off.free_offer_costs(grants, i.pairs, settings), i.derived_free_tier_cost, i.derived_package_price, i.derived_cac]
    table = rep.derived_assumptions(i.users, derived, rewards, i.settings)
    return read_version(spark, write_snapshot(table, out, single_file=True), table)


def snapshot_metrics(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Stores the lifetime-value report as the current snapshot and reads it back."""
    root = snapshot_dir or new_work_dir(spark, "snapshot_metrics")
    return replace_snapshot(Inputs(spark, data_dir, settings, shared=True).report(), root, _report_order())


# Engagement ----------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return eng.active_users(i.tables.raw("paid_actions"), i.pairs, "day", i.settings)


def weekly_active_users(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return eng.active_users(i.tables.raw("paid_actions"), i.pairs, "week_start", i.settings)


def monthly_active_users(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return eng.active_users(i.tables.raw("paid_actions"), i.pairs, "month_start", i.settings)


def approx_daily_active_users(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return eng.approx_active_users(i.tables.raw("paid_actions"), i.pairs, "day", i.settings)


def approx_monthly_active_users(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return eng.approx_active_users(i.tables.raw("paid_actions"), i.pairs, "month_start", i.settings)


def weekly_cohort_retention(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    # A user's cohort is their first period ever, also when the report starts later.
    i = Inputs(spark, data_dir, replace(settings, since=None))
    return eng.cohort_retention(i.tables.raw("paid_actions"), i.pairs, "week", settings)


def monthly_cohort_retention(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    # A user's cohort is their first period ever, also when the report starts later.
    i = Inputs(spark, data_dir, replace(settings, since=None))
    return eng.cohort_retention(i.tables.raw("paid_actions"), i.pairs, "month", settings)


def payer_conversion_by_cohort(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return eng.payer_conversion_by_cohort(i.tables.user_sources, i.pairs, i.tables.payments, i.settings)


# Serving cost and cash -----------------------------------------------------

def api_cost_by_day(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    actions = Tables(spark, data_dir, settings).unique_columns("paid_actions", ["user_id", "datetime", "action_type", "cost"])
    return fin.api_cost_by_day(actions)


def daily_finance(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    actions = i.tables.unique_columns("paid_actions", ["datetime", "cost"])
    return fin.daily_finance(actions, i.usd, i.tables.campaigns)


def top_cost_users(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return fin.top_cost_users(Tables(spark, data_dir, settings).unique_columns("paid_actions", ["user_id", "cost"]))


def approx_cost_quantiles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return fin.approx_cost_quantiles(Tables(spark, data_dir, settings).unique_columns("paid_actions", ["action_type", "cost"]), settings)


def late_action_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return fin.late_action_rows(Tables(spark, data_dir, settings).actions)


def user_unit_economics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    t = i.tables
    actions = t.unique_columns("paid_actions", ["user_id", "datetime", "cost"])
    return fin.user_unit_economics(t.user_sources, actions, t.periods, i.usd, i.settings)


# Subscription periods ------------------------------------------------------

def active_subscribers_by_day(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return sub.active_subscribers_by_day(Tables(spark, data_dir, settings).periods)


def subscription_overlaps(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return sub.subscription_overlaps(Tables(spark, data_dir, settings).periods)


def paid_renewal_rate(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return sub.paid_renewal_rate(Tables(spark, data_dir, settings).periods)


def free_to_paid_conversion(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    return sub.free_to_paid_conversion(i.tables.periods, i.pairs, i.settings)


def reconcile_subscription_payments(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Paid periods nobody or somebody repeatedly paid for, and payments that opened none."""
    i = Inputs(spark, data_dir, settings)
    return paid.reconcile(i.tables.periods, i.usd, i.settings)


def paid_subscriber_flow(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Paying subscribers gained, regained, kept and lost each month."""
    i = Inputs(spark, data_dir, settings)
    return paid.subscriber_flow(i.tables.periods, i.pairs, i.settings)


def payer_propensity(spark: SparkSession, data_dir: str, model_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """How likely each user who has not paid yet is to pay within the payer window; saves
    the fitted model and its quality below ``model_dir``, a new folder."""
    t = Tables(spark, data_dir, settings)
    folder = model_dir or new_work_dir(spark, "payer_propensity")
    return propensity.payer_propensity(t.user_sources, t.raw("paid_actions"), t.periods, t.raw("income_ledger"), folder, settings)


# Loading -------------------------------------------------------------------

def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the seven base tables with declared schemas (failing on drift) and
    reports stored and distinct rows of each."""
    return ing.scan_tables(Tables(spark, data_dir))


def ingest_income_ledger(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Merges the payment export into the ledger table keyed by payment id.

    Rejected payments go to the folder ``<ledger_dir>_rejected``.  Run one load of a
    ledger at a time.
    """
    work = new_work_dir(spark, "ingest_income_ledger")
    ledger = ledger_dir or f"{work}/ledger"
    incoming = Tables(spark, data_dir).raw("income_ledger")
    return ing.merge_ledger(spark, incoming, ledger, f"{ledger.rstrip('/')}_rejected")


def ingest_user_subscriptions(spark: SparkSession, data_dir: str, periods_dir: str | None = None) -> DataFrame:
    """Upserts subscription periods by id; open or reversed periods are also listed in
    the folder ``<periods_dir>_problems``."""
    work = new_work_dir(spark, "ingest_user_subscriptions")
    periods = periods_dir or f"{work}/periods"
    incoming = Tables(spark, data_dir).raw("user_subscriptions")
    return ing.upsert_periods(spark, incoming, periods, f"{periods.rstrip('/')}_problems")


def ingest_referrals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the links, the distinct attempts with owners, and attempts on unknown links."""
    out = output_dir or new_work_dir(spark, "ingest_referrals")
    t = Tables(spark, data_dir)
    _, attempts_version, _ = ing.load_referrals(t.raw("referral_program"), t.raw("referral_actions"), out)
    return spark.read.parquet(attempts_version)


def daily_source_facts(spark: SparkSession, data_dir: str, facts_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Loads the folder's users, actions, payments and advertising entries into the table
    of daily figures per source and returns the table.

    Run again with the same ``facts_dir`` for each further portion of the data;
    ``daily_facts.read`` gives the figures of a date range.
    """
    root = (facts_dir or new_work_dir(spark, "daily_source_facts")).rstrip("/")
    i = Inputs(spark, data_dir, settings)
    actions = i.tables.unique_columns("paid_actions", ["user_id", "datetime", "cost"])
    daily_facts.load(spark, daily_facts.entries(actions, i.usd, i.tables.campaigns), i.pairs, root)
    return daily_facts.read(spark, root)


# Referral chains -----------------------------------------------------------

def referral_root_source(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    i = Inputs(spark, data_dir, settings)
    edges = chains.referral_edges(i.tables.links, i.tables.attempts, i.settings)
    return chains.referral_root_source(edges, i.pairs)


def referral_tree_size(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = Tables(spark, data_dir, settings)
    return chains.referral_tree_size(chains.referral_edges(t.links, t.attempts, settings))
