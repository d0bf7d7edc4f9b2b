"""The lifetime-value report per acquisition source, and its intermediate tables.

The report starts from the users-by-source rows, attaches revenue, action
costs, acquisition cost, free-quota use and the finance assumptions by source
label, fills the report defaults, adds per-user costs and referral counts, and
ends with cost per user, cost per paying user, conversion and customer lifetime
value.  All tables here hold one row per source, so the joins are between small
tables; adaptive execution broadcasts them once their real size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions import sql_double, sql_ratio
from unitecon.plans import acquisition as acq
from unitecon.plans import referrals as ref
from unitecon.plans import revenue as rev
from unitecon.plans import usage as use
from unitecon.plans.sql_base import statement
from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.schemas import SCHEMAS

PURCHASES = [
    "num_bought_pkg_photo_audio", "num_bought_pkg_file_video", "num_bought_pkg_text_web",
    "num_bought_tarif_basic", "num_bought_tarif_text", "num_bought_tarif_small", "num_bought_tarif_medium",
]
REVENUE = ["total_income", "num_paid_times", *PURCHASES, "num_user_who_pays"]
_SFX = ["text_web", "pic_audio", "file_video"]
COSTS = (
    [f"avg_cost_{s}" for s in _SFX] + [f"num_actions_{s}" for s in _SFX]
    + [f"spent_total_actions_{s}" for s in _SFX] + ["total_spent_api", "paid_operations_count"]
)
RATIOS = ["ratio_text_web_free", "ratio_pic_audio_free", "ratio_doc_video_free"]
ASSUMPTIONS = [
    "profit_margin", "cost_of_free_packages_usd", "cost_of_free_gifts_usd", "cost_on_api_free_subscription_usd",
    "avg_pct_spent_from_package", "avg_pct_spent_from_gift", "avg_package_price_usd",
]
LOOKUP = [*ASSUMPTIONS, "cac"]
REFERRALS = ["number_users_created_referral_links", "number_created_referral_links", "users_used_referral"]
_LONGS = {"num_paid_times", "num_user_who_pays", *PURCHASES, "paid_operations_count",
          *[f"num_actions_{s}" for s in _SFX]}

EFFICIENCY = [
    "incoming_type", "user_tot_number", "total_income_usd", "payment_operations", "uniq_users_paid",
    "total_spent_api", "paid_operations_count", "total_spent_acquisition_corrected", "profit_margin", "cac",
    "cost_of_free_packages_per_user_usd", "cost_of_free_gifts_per_user", "cost_on_api_free_subscription_per_user",
    *REFERRALS, "avg_package_price_usd", "cpu", "cppu", "conversion_to_payments",
]
REPORT = [*EFFICIENCY, "cltv"]


def _or_null(columns: list[str], name: str, dtype: str = "double") -> str:
    return name if name in columns else f"CAST(NULL AS {dtype}) AS {name}"


def finance_lookup(assumptions: DataFrame) -> DataFrame:
    """The finance assumptions keyed by ``source``, values as stored."""
    return assumptions.select(F.col("inkoming_type").alias("source"), *LOOKUP)


def scan_lookups(assumptions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The finance assumptions with every missing value replaced by its report default."""
    rates = {"avg_pct_spent_from_package", "avg_pct_spent_from_gift"}

    def filled(c: str) -> Column:
        default = settings.default_use_rate if c in rates else (
            settings.default_package_price if c == "avg_package_price_usd" else 0.0)
        return F.coalesce(F.col(c), F.lit(default)).alias(c)

    order = ["profit_margin", "cac", "cost_of_free_packages_usd", "cost_of_free_gifts_usd",
             "cost_on_api_free_subscription_usd", "avg_pct_spent_from_package", "avg_pct_spent_from_gift",
             "avg_package_price_usd"]
    return assumptions.select("inkoming_type", *[filled(c) for c in order])


def lookup_with_overrides(users: DataFrame, finance: DataFrame, overrides: dict[str, DataFrame]) -> DataFrame:
    """Assumptions per report row: the finance values, except columns taken from
    ``overrides`` (column name -> table of ``source`` and that column)."""
    keep = [c for c in LOOKUP if c not in overrides]
    look = users.select("source").join(finance.select("source", *keep), "source", "left")
    for col, table in overrides.items():
        look = look.join(table.select("source", col), "source", "left")
    return look.select("source", *LOOKUP)


def derived_assumptions(users: DataFrame, derived: list[DataFrame], rewards: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The finance table of assumptions for every report row, from tables per ``source``.

    The referral source costs what its rewards cost per user.  What no table has is NULL;
    the report fills in its defaults when it reads the table.
    """
    rows = users.select("source")
    for table in derived:
        rows = rows.join(table, "source", "left")
    reward = rewards.select("reward_cost_per_user_usd").scalar()
    cac = F.when(F.col("source") == settings.referral_source, reward).otherwise(F.col("cac"))
    rows = rows.withColumn("cac", cac).withColumnRenamed("source", "inkoming_type")
    return rows.select(*SCHEMAS["source_assumptions"].names)


def source_metrics(
    users: DataFrame,
    revenue: DataFrame,
    costs: DataFrame,
    acquisition: DataFrame,
    lookup: DataFrame,
    free_quota: DataFrame | None = None,
) -> DataFrame:
    """One wide row per users-by-source row; NULL where a table has no row, or lacks a
    cost or quota column that the caller does not show."""
    wide = users.join(revenue, "source", "left").join(costs, "source", "left").join(
        acquisition, "source", "left"
    )
    if free_quota is not None:
        wide = wide.join(free_quota, "source", "left")
    wide = wide.join(lookup.select("source", *ASSUMPTIONS), "source", "left")
    columns = wide.columns
    return wide.selectExpr(
        "source", "user_tot_number", *REVENUE,
        *[_or_null(columns, c, "bigint" if c in _LONGS else "double") for c in COSTS],
        "total_spent_acquisition_corrected", *[_or_null(columns, c) for c in RATIOS], *ASSUMPTIONS,
    )


def metric_defaults(metrics: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report defaults filled in and revenue measures renamed; acquisition left as is."""
    def zero(c: str, alias: str | None = None) -> str:
        z = "0" if c in _LONGS else sql_double(0.0)
        return f"coalesce({c}, {z}) AS {alias or c}"

    def default(c: str, value: float) -> str:
        return f"coalesce({c}, {sql_double(value)}) AS {c}"

    # One selectExpr builds the whole column list in a single call.
    return metrics.selectExpr(
        "source", "user_tot_number",
        zero("total_income", "total_income_usd"),
        zero("num_paid_times", "payment_operations"),
        zero("num_user_who_pays", "uniq_users_paid"),
        *[zero(c) for c in PURCHASES], *[zero(c) for c in COSTS], *[zero(c) for c in RATIOS],
        "total_spent_acquisition_corrected",
        *[zero(c) for c in ["profit_margin", "cost_of_free_packages_usd", "cost_of_free_gifts_usd",
                            "cost_on_api_free_subscription_usd"]],
        default("avg_pct_spent_from_package", settings.default_use_rate),
        default("avg_pct_spent_from_gift", settings.default_use_rate),
        default("avg_package_price_usd", settings.default_package_price),
    )


def source_detail(defaults: DataFrame, lookup: DataFrame, funnel: DataFrame) -> DataFrame:
    """Sources with users: all measures, cac, referral counts and per-user free-offer costs."""
    d = (
        defaults.where(F.col("user_tot_number") > 0)
        .join(lookup.selectExpr("source", "cac AS _cac"), "source", "left")
        .join(funnel, "source", "left")
    )
    n = "user_tot_number"
    return d.selectExpr(
        "source AS incoming_type", "user_tot_number", "total_income_usd", "payment_operations",
        "uniq_users_paid", *PURCHASES, *COSTS, *RATIOS, "total_spent_acquisition_corrected",
        f"coalesce(_cac, {sql_double(0.0)}) AS cac",
        *REFERRALS, "profit_margin", "avg_package_price_usd",
        sql_ratio("cost_of_free_packages_usd * avg_pct_spent_from_package", n)
        + " AS cost_of_free_packages_per_user_usd",
        sql_ratio("cost_of_free_gifts_usd * avg_pct_spent_from_gift", n) + " AS cost_of_free_gifts_per_user",
        sql_ratio("cost_on_api_free_subscription_usd", n) + " AS cost_on_api_free_subscription_per_user",
    )


def acquisition_efficiency(detail: DataFrame) -> DataFrame:
    """Cost per user, cost per paying user and conversion to payment, per source."""
    spend = "total_spent_acquisition_corrected"
    return detail.selectExpr(
        *EFFICIENCY[:-3],
        f"coalesce({sql_ratio(spend, 'user_tot_number')}, {sql_double(0.0)}) AS cpu",
        f"CASE WHEN uniq_users_paid > 0 THEN {sql_ratio(spend, 'uniq_users_paid')} END AS cppu",
        f"{sql_ratio('uniq_users_paid', 'user_tot_number')} AS conversion_to_payments",
    )


def lifetime_value(efficiency: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Adds customer lifetime value and orders sources by users, then label."""
    cltv = (
        f"conversion_to_payments * profit_margin * avg_package_price_usd * {sql_double(settings.lifetime_purchases)}"
        " - cac - cost_of_free_packages_per_user_usd - cost_of_free_gifts_per_user"
        " - cost_on_api_free_subscription_per_user"
    )
    return efficiency.selectExpr(*EFFICIENCY, f"{cltv} AS cltv").orderBy(
        F.desc("user_tot_number"), F.asc("incoming_type")
    )


# DuckDB statements of the report chain.

_FINANCE_LOOK = """
look AS (
    SELECT inkoming_type AS source, profit_margin, cost_of_free_packages_usd, cost_of_free_gifts_usd,
           cost_on_api_free_subscription_usd, avg_pct_spent_from_package, avg_pct_spent_from_gift,
           avg_package_price_usd, cac
    FROM source_assumptions
)
"""

_MARGIN = """
margin AS (
    SELECT source, (total_income - coalesce(total_spent_api, 0.0)) / nullif(total_income, 0.0) AS profit_margin
    FROM revenue LEFT JOIN costs USING (source)
)
"""

_CAC = """
cac_tab AS (
    SELECT source, total_spent_acquisition_corrected / user_tot_number AS cac
    FROM acquisition JOIN users USING (source)
)
"""

_DATA_LOOK = """
look AS (
    SELECT u.source, m.profit_margin, f.cost_of_free_packages_usd, f.cost_of_free_gifts_usd,
           fc.cost_on_api_free_subscription_usd, f.avg_pct_spent_from_package, f.avg_pct_spent_from_gift,
           pp.avg_package_price_usd, c.cac
    FROM users u
    LEFT JOIN (SELECT inkoming_type AS source, * FROM source_assumptions) f USING (source)
    LEFT JOIN margin m USING (source)
    LEFT JOIN free_cost fc USING (source)
    LEFT JOIN package_price pp USING (source)
    LEFT JOIN cac_tab c USING (source)
)
"""

_RATIO_COLS = ", ".join(RATIOS)
_METRICS = f"""
metrics AS (
    SELECT source, user_tot_number, {", ".join(REVENUE)}, {", ".join(COSTS)},
           total_spent_acquisition_corrected, {_RATIO_COLS}, {", ".join(ASSUMPTIONS)}
    FROM users
    LEFT JOIN revenue USING (source)
    LEFT JOIN costs USING (source)
    LEFT JOIN acquisition USING (source)
    LEFT JOIN free_quota USING (source)
    LEFT JOIN (SELECT source, {", ".join(ASSUMPTIONS)} FROM look) USING (source)
)
"""


def _zero(c: str) -> str:
    return f"coalesce({c}, {'0' if c in _LONGS else '0.0'})"


_DEFAULTS = f"""
defaults AS (
    SELECT source, user_tot_number,
           coalesce(total_income, 0.0) AS total_income_usd,
           coalesce(num_paid_times, 0) AS payment_operations,
           coalesce(num_user_who_pays, 0) AS uniq_users_paid,
           {", ".join(f"{_zero(c)} AS {c}" for c in PURCHASES + COSTS + RATIOS)},
           total_spent_acquisition_corrected,
           {", ".join(f"{_zero(c)} AS {c}" for c in ASSUMPTIONS[:4])},
           coalesce(avg_pct_spent_from_package, 1.0) AS avg_pct_spent_from_package,
           coalesce(avg_pct_spent_from_gift, 1.0) AS avg_pct_spent_from_gift,
           coalesce(avg_package_price_usd, 2.0) AS avg_package_price_usd
    FROM metrics
)
"""

_DETAIL = f"""
detail AS (
    SELECT d.source AS incoming_type, user_tot_number, total_income_usd, payment_operations, uniq_users_paid,
           {", ".join(PURCHASES)}, {", ".join(COSTS)}, {_RATIO_COLS}, total_spent_acquisition_corrected,
           coalesce(l.cac, 0.0) AS cac,
           f.number_users_created_referral_links, f.number_created_referral_links, f.users_used_referral,
           profit_margin, avg_package_price_usd,
           cost_of_free_packages_usd * avg_pct_spent_from_package / user_tot_number
               AS cost_of_free_packages_per_user_usd,
           cost_of_free_gifts_usd * avg_pct_spent_from_gift / user_tot_number AS cost_of_free_gifts_per_user,
           cost_on_api_free_subscription_usd / user_tot_number AS cost_on_api_free_subscription_per_user
    FROM defaults d
    LEFT JOIN (SELECT source, cac FROM look) l ON l.source = d.source
    LEFT JOIN funnel f ON f.source = d.source
    WHERE user_tot_number > 0
)
"""

_EFFICIENCY = f"""
efficiency AS (
    SELECT {", ".join(EFFICIENCY[:-3])},
           coalesce(total_spent_acquisition_corrected / user_tot_number, 0.0) AS cpu,
           CASE WHEN uniq_users_paid > 0 THEN total_spent_acquisition_corrected / uniq_users_paid END AS cppu,
           uniq_users_paid / user_tot_number AS conversion_to_payments
    FROM detail
)
"""

_LTV_FINAL = """
SELECT *, conversion_to_payments * profit_margin * avg_package_price_usd * 2.5 - cac
          - cost_of_free_packages_per_user_usd - cost_of_free_gifts_per_user
          - cost_on_api_free_subscription_per_user AS cltv
FROM efficiency ORDER BY user_tot_number DESC, incoming_type
"""

_CHAIN = [
    use._MATCHED, use._FREQ, use._APU, use._APS, use._FREE_QUOTA, use._COSTS,
    rev._REVENUE, rev._USERS, acq._SPEND, acq._ACQUISITION,
    ref._CREATED, ref._SUCCESSES, ref._REFERRERS, ref._FUNNEL,
]
_FINANCE_CHAIN = [*_CHAIN, _FINANCE_LOOK, _METRICS, _DEFAULTS, _DETAIL, _EFFICIENCY]
_DATA_CHAIN = [
    *_CHAIN, use._FREE_TIER_COST, rev._PACKAGE_PRICE, _MARGIN, _CAC, _DATA_LOOK,
    _METRICS, _DEFAULTS, _DETAIL, _EFFICIENCY,
]

SOURCE_METRICS_SQL = statement(*_FINANCE_CHAIN[:-3], final="SELECT * FROM metrics")
METRIC_DEFAULTS_SQL = statement(*_FINANCE_CHAIN[:-2], final="SELECT * FROM defaults")
SOURCE_DETAIL_SQL = statement(*_FINANCE_CHAIN[:-1], final="SELECT * FROM detail")
ACQUISITION_EFFICIENCY_SQL = statement(*_FINANCE_CHAIN, final="SELECT * FROM efficiency")
LIFETIME_VALUE_SQL = statement(*_FINANCE_CHAIN, final=_LTV_FINAL)
LIFETIME_VALUE_FROM_DATA_SQL = statement(*_DATA_CHAIN, final=_LTV_FINAL)
MARGIN_BY_SOURCE_SQL = statement(rev._REVENUE, use._COSTS, _MARGIN, final="SELECT * FROM margin")

SCAN_LOOKUPS_SQL = """
SELECT inkoming_type, coalesce(profit_margin, 0.0) AS profit_margin, coalesce(cac, 0.0) AS cac,
       coalesce(cost_of_free_packages_usd, 0.0) AS cost_of_free_packages_usd,
       coalesce(cost_of_free_gifts_usd, 0.0) AS cost_of_free_gifts_usd,
       coalesce(cost_on_api_free_subscription_usd, 0.0) AS cost_on_api_free_subscription_usd,
       coalesce(avg_pct_spent_from_package, 1.0) AS avg_pct_spent_from_package,
       coalesce(avg_pct_spent_from_gift, 1.0) AS avg_pct_spent_from_gift,
       coalesce(avg_package_price_usd, 2.0) AS avg_package_price_usd
FROM source_assumptions
"""
