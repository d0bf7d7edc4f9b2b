"""Revenue: payments in US dollars, per source, per month, per currency, and the
per-user revenue ratios built on them.

A payment is worth ``amount / rate`` dollars in a known currency and 0 in any
other one, yet still counts as a payment and makes its user a payer.  Taxes are
ignored.  Per-source figures reduce payments per user before meeting the
user-source pairs; payers are counted afresh for the subtotal row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions import month_start, ratio, sql_string, usd_amount
from unitecon.functions.columns import MONEY
from unitecon.operators import user_count, with_total
from unitecon.plans.acquisition import _ACQUISITION, _SPEND
from unitecon.plans.sql_base import msum, statement
from unitecon.settings import DEFAULTS, Settings


def dollar_payments(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Payments with the payer as ``user_id``, a purchase label and ``income_usd``."""
    return payments.select(
        "payment_id",
        F.col("source_name_user_id").alias("user_id"),
        "purpose",
        "details",
        F.concat(F.col("purpose"), F.lit(" "), F.col("details")).alias("combined_paid_for_name"),
        usd_amount("recieved", "recieved_currency", settings).alias("income_usd"),
        "recieved",
        "recieved_currency",
        "datetime",
    )


def payments_in_usd(usd: DataFrame) -> DataFrame:
    return usd.select("payment_id", "user_id", "purpose", "details", "combined_paid_for_name", "income_usd")


def _purchase_counts(settings: Settings) -> list:
    pkg = [F.expr(f"count_if(combined_paid_for_name = {sql_string(label)}) AS num_bought_pkg_{s}")
           for label, s in settings.package_labels]
    tariff = [F.expr(f"count_if(details = {sql_string(label)}) AS num_bought_tarif_{s}")
              for label, s in settings.tariff_labels]
    return pkg + tariff


def revenue_by_user(usd: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per payer: exact dollar income, payments and purchase counts."""
    return usd.groupBy("user_id").agg(
        F.sum(F.col("income_usd").cast(MONEY)).alias("_income"),
        F.count(F.lit(1)).alias("_payments"),
        *_purchase_counts(settings),
    )


def revenue_by_source(usd: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source and total: dollar revenue, payments, purchases and payers."""
    joined = revenue_by_user(usd, settings).join(pairs.select("user_id", "source", "primary"), "user_id")
    counts = [f"num_bought_pkg_{s}" for _, s in settings.package_labels] + [
        f"num_bought_tarif_{s}" for _, s in settings.tariff_labels
    ]
    return with_total(
        joined,
        [
            F.expr("CAST(sum(_income) AS DOUBLE) AS total_income"),
            F.expr("sum(_payments) AS num_paid_times"),
            *[F.expr(f"sum({c}) AS {c}") for c in counts],
            user_count().alias("num_user_who_pays"),
        ],
        settings=settings,
    )


def revenue_by_source_month(usd: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source and month, and total per month: dollar revenue, payments, payers."""
    per_user = usd.groupBy("user_id", month_start("datetime").alias("month_start")).agg(
        F.sum(F.col("income_usd").cast(MONEY)).alias("_income"), F.count(F.lit(1)).alias("_payments")
    )
    joined = per_user.join(pairs.select("user_id", "source", "primary"), "user_id")
    out = with_total(
        joined,
        [
            F.sum("_income").alias("_income"),
            F.sum("_payments").alias("payments"),
            user_count().alias("payers"),
        ],
        by=["month_start"],
        settings=settings,
    )
    return out.select(
        "source", "month_start",
        F.coalesce(F.col("_income").cast("double"), F.lit(0.0)).alias("total_income_usd"),
        "payments", "payers",
    )


def cohort_grid(usd: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source (and total), registration month and month since registration:
    the cohort's size, its exact dollar revenue in that month (``_income``) and
    up to its end (``_cumulative``), and the members who have paid by then.

    A user's cohort under a source is the month of their earliest registration
    with that label; the subtotal takes their earliest registration under any
    label, so each user sits in exactly one total cohort.  Every month from 0 up
    to the last month holding a payment or registration appears, empty ones with
    0.  A payment dated before the registration month counts in month 0; users
    without a registration time and payments without a time have no month and
    are left out, as are payments of users missing from the user table.

    Payments shrink to one row per payer and month before meeting the users, the
    month totals are summed per cohort map-side, and only the small
    cohort-by-month grid is windowed.
    """
    by_source = pairs.where(F.col("first_seen").isNotNull()).select(
        "user_id", "source", month_start("first_seen").alias("cohort_month")
    )
    overall = (
        pairs.groupBy("user_id").agg(F.min("first_seen").alias("_first"))
        .where(F.col("_first").isNotNull())
        .select("user_id", F.lit(settings.total_label).alias("source"), month_start("_first").alias("cohort_month"))
    )
    starts = by_source.unionByName(overall)
    per_month = usd.where(F.col("datetime").isNotNull()).groupBy(
        "user_id", month_start("datetime").alias("pay_month")
    ).agg(F.sum(F.col("income_usd").cast(MONEY)).alias("_income"))
    # The last month of the data: one value, reduced map-side on both inputs.
    last = (
        per_month.select(F.col("pay_month").alias("_month"))
        .unionByName(starts.select(F.col("cohort_month").alias("_month")))
        .agg(F.max("_month"))
        .scalar()
    )

    def months_since(month: str) -> Column:
        return F.greatest(F.lit(0), F.months_between(F.col(month), F.col("cohort_month")).cast("int"))

    keys = ["source", "cohort_month", "months_since"]
    monthly = per_month.join(starts, "user_id").groupBy(
        "source", "cohort_month", months_since("pay_month").alias("months_since")
    ).agg(F.sum("_income").alias("_income"))
    first_paid = per_month.groupBy("user_id").agg(F.min("pay_month").alias("_first_paid"))
    new_payers = first_paid.join(starts, "user_id").groupBy(
        "source", "cohort_month", months_since("_first_paid").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("_new_payers"))
    sizes = starts.groupBy("source", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    if last is None:
        span = F.lit(None).cast("int")
    else:
        span = F.greatest(F.lit(0), F.months_between(F.lit(last), F.col("cohort_month")).cast("int"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), span)))
    joined = grid.join(monthly, keys, "left").join(new_payers, keys, "left")
    upto = Window.partitionBy("source", "cohort_month").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    income = F.coalesce(F.col("_income"), F.lit(0).cast(MONEY))
    return joined.select(
        "source", "cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_users",
        income.alias("_income"),
        F.sum(income).over(upto).alias("_cumulative"),
        F.sum(F.coalesce(F.col("_new_payers"), F.lit(0))).over(upto).alias("cumulative_payers"),
    )


def cohort_revenue(grid: DataFrame) -> DataFrame:
    """How revenue per user builds up after registration: per source (and total),
    registration month and month since registration, the cohort's dollar revenue
    in that month, cumulated to its end, per cohort member, and the members who
    have paid by then (see :func:`cohort_grid` for who belongs where)."""
    cumulative = F.col("_cumulative").cast("double")
    return grid.select(
        "source", "cohort_month", "months_since", "cohort_users",
        F.col("_income").cast("double").alias("revenue_usd"),
        cumulative.alias("cumulative_revenue_usd"),
        (cumulative / F.col("cohort_users")).alias("cumulative_revenue_per_user"),
        "cumulative_payers",
    )


def payback_by_source(grid: DataFrame, cac: DataFrame) -> DataFrame:
    """Months until a source's users have paid back what acquiring one cost.

    Cohorts are pooled by month since registration; month ``m`` pools only the
    cohorts the data covers that far, so young cohorts do not drag the curve
    down.  ``payback_months`` is the first month whose pooled cumulative revenue
    per user reaches the source's acquisition cost per user (``cac``, spend as
    the report counts it over all users of the source); NULL when it never does
    or the cost is unknown.  Also returned: the cohort members, the months the
    data covers and the revenue per member so far.

    The grid holds one row per cohort and month, so both groupings here are small.
    """
    pooled = grid.groupBy("source", "months_since").agg(
        F.sum("cohort_users").alias("_users"),
        F.sum("_cumulative").alias("_cumulative"),
        F.sum("_income").alias("_income"),
    ).join(cac, "source", "left")
    per_user = ratio("_cumulative", "_users")
    return pooled.groupBy("source", "cac").agg(
        F.max(F.when(F.col("months_since") == 0, F.col("_users"))).alias("cohort_users"),
        F.max("months_since").alias("months_covered"),
        F.sum("_income").alias("_revenue"),
        F.min(F.when(per_user >= F.col("cac"), F.col("months_since"))).alias("payback_months"),
    ).select(
        "source", "cac", "cohort_users", "months_covered",
        ratio("_revenue", "cohort_users").alias("revenue_per_user_to_date"),
        "payback_months",
    )


def income_by_currency(usd: DataFrame) -> DataFrame:
    """Per month and stored currency: payments, amounts, dollar value, missing amounts."""
    return usd.groupBy(month_start("datetime").alias("month_start"), F.col("recieved_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.col("recieved").cast(MONEY)).cast("double"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum(F.col("income_usd").cast(MONEY)).cast("double"), F.lit(0.0)).alias("income_usd"),
        F.count_if(F.col("recieved").isNull()).alias("null_amounts"),
    )


def package_price_by_source(usd: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per source and total: mean dollar price paid for packages in a known currency."""
    known = [code for code, _ in settings.usd_rates]
    packages = usd.where(
        (F.col("purpose") == settings.package_purpose)
        & F.col("recieved_currency").isin(*known)
        & F.col("income_usd").isNotNull()
    )
    per_user = packages.groupBy("user_id").agg(
        F.sum(F.col("income_usd").cast(MONEY)).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    joined = per_user.join(pairs.select("user_id", "source"), "user_id")
    out = with_total(joined, [F.sum("_sum").alias("_sum"), F.sum("_n").alias("packages")], settings=settings)
    return out.select(
        "source", ratio(F.col("_sum").cast("double"), "packages").alias("avg_package_price_usd"), "packages"
    )


def arpu_by_source(users: DataFrame, revenue: DataFrame) -> DataFrame:
    """Revenue per user and per payer, and the payer share, per source and total."""
    joined = users.join(revenue.select("source", "total_income", "num_user_who_pays"), "source", "left")
    return joined.select(
        "source",
        ratio(F.coalesce(F.col("total_income"), F.lit(0.0)), "user_tot_number").alias("arpu"),
        ratio("total_income", "num_user_who_pays").alias("arppu"),
        F.coalesce(ratio("num_user_who_pays", "user_tot_number"), F.lit(0.0)).alias("payer_share"),
    )


def margin_by_source(revenue: DataFrame, costs: DataFrame) -> DataFrame:
    """(Revenue - API cost) / revenue per source with a payment, and in total."""
    joined = revenue.select("source", "total_income").join(
        costs.select("source", "total_spent_api"), "source", "left"
    )
    api = F.coalesce(F.col("total_spent_api"), F.lit(0.0))
    return joined.select(
        "source", ratio(F.col("total_income") - api, "total_income").alias("profit_margin")
    )


_REVENUE = f"""
revenue AS (
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           {msum("income_usd")} AS total_income,
           count(*) AS num_paid_times,
           count(*) FILTER (WHERE combined_paid_for_name = 'package Photo&Audio') AS num_bought_pkg_photo_audio,
           count(*) FILTER (WHERE combined_paid_for_name = 'package File&Video') AS num_bought_pkg_file_video,
           count(*) FILTER (WHERE combined_paid_for_name = 'package Text') AS num_bought_pkg_text_web,
           count(*) FILTER (WHERE details = 'basic') AS num_bought_tarif_basic,
           count(*) FILTER (WHERE details = 'text&web') AS num_bought_tarif_text,
           count(*) FILTER (WHERE details = 'small') AS num_bought_tarif_small,
           count(*) FILTER (WHERE details = 'medium') AS num_bought_tarif_medium,
           count(DISTINCT u.user_id) AS num_user_who_pays
    FROM usd u JOIN pairs p ON u.user_id = p.user_id
    GROUP BY GROUPING SETS ((p.source), ())
)
"""

_USERS = """
users AS (
    SELECT CASE WHEN grouping(source) = 1 THEN 'total' ELSE source END AS source,
           count(DISTINCT user_id) AS user_tot_number
    FROM pairs GROUP BY GROUPING SETS ((source), ())
)
"""

PAYMENTS_IN_USD_SQL = statement(
    final="SELECT payment_id, user_id, purpose, details, combined_paid_for_name, income_usd FROM usd"
)
REVENUE_BY_SOURCE_SQL = statement(_REVENUE, final="SELECT * FROM revenue")

REVENUE_BY_SOURCE_MONTH_SQL = statement(
    final=f"""
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           CAST(date_trunc('month', u.datetime) AS DATE) AS month_start,
           coalesce({msum("income_usd")}, 0.0) AS total_income_usd,
           count(*) AS payments,
           count(DISTINCT u.user_id) AS payers
    FROM usd u JOIN pairs p ON u.user_id = p.user_id
    GROUP BY GROUPING SETS ((p.source, month_start), (month_start))
    """
)

INCOME_BY_CURRENCY_SQL = statement(
    final=f"""
    SELECT CAST(date_trunc('month', datetime) AS DATE) AS month_start, recieved_currency AS currency,
           count(*) AS payments,
           coalesce({msum("recieved")}, 0.0) AS amount,
           coalesce({msum("income_usd")}, 0.0) AS income_usd,
           count(*) FILTER (WHERE recieved IS NULL) AS null_amounts
    FROM usd GROUP BY 1, 2
    """
)

_PACKAGE_PRICE = f"""
package_price AS (
    SELECT CASE WHEN grouping(p.source) = 1 THEN 'total' ELSE p.source END AS source,
           {msum("income_usd")} / count(*) AS avg_package_price_usd,
           count(*) AS packages
    FROM usd u JOIN pairs p ON u.user_id = p.user_id
    WHERE purpose = 'package' AND recieved_currency IN ('RUB', 'XTR') AND income_usd IS NOT NULL
    GROUP BY GROUPING SETS ((p.source), ())
)
"""

PACKAGE_PRICE_BY_SOURCE_SQL = statement(_PACKAGE_PRICE, final="SELECT * FROM package_price")

ARPU_BY_SOURCE_SQL = statement(
    _REVENUE, _USERS,
    final="""
    SELECT source,
           coalesce(total_income, 0.0) / user_tot_number AS arpu,
           CASE WHEN num_user_who_pays > 0 THEN total_income / num_user_who_pays END AS arppu,
           coalesce(num_user_who_pays, 0) / user_tot_number AS payer_share
    FROM users LEFT JOIN revenue USING (source)
    """,
)

_COHORTS = (
    """
    starts AS (
        SELECT user_id, source, CAST(date_trunc('month', first_seen) AS DATE) AS cohort_month
        FROM pairs WHERE first_seen IS NOT NULL
        UNION ALL
        SELECT user_id, 'total', CAST(date_trunc('month', min(first_seen)) AS DATE)
        FROM pairs GROUP BY user_id HAVING min(first_seen) IS NOT NULL
    )
    """,
    """
    pm AS (
        SELECT user_id, CAST(date_trunc('month', datetime) AS DATE) AS pay_month,
               sum(CAST(income_usd AS DECIMAL(28,10))) AS inc
        FROM usd WHERE datetime IS NOT NULL GROUP BY 1, 2
    )
    """,
    """
    last AS (
        SELECT max(m) AS last_month FROM (
            SELECT pay_month AS m FROM pm UNION ALL SELECT cohort_month FROM starts
        )
    )
    """,
    """
    grid AS (
        SELECT s.source, s.cohort_month, s.cohort_users,
               unnest(generate_series(0, greatest(0, datediff('month', s.cohort_month, l.last_month))))
                   AS months_since
        FROM (SELECT source, cohort_month, count(*) AS cohort_users FROM starts GROUP BY 1, 2) s, last l
    )
    """,
    """
    monthly AS (
        SELECT st.source, st.cohort_month,
               greatest(0, datediff('month', st.cohort_month, pm.pay_month)) AS months_since,
               sum(pm.inc) AS inc
        FROM pm JOIN starts st USING (user_id) GROUP BY 1, 2, 3
    )
    """,
    """
    firsts AS (
        SELECT st.source, st.cohort_month,
               greatest(0, datediff('month', st.cohort_month, f.first_month)) AS months_since,
               count(*) AS new_payers
        FROM (SELECT user_id, min(pay_month) AS first_month FROM pm GROUP BY 1) f
        JOIN starts st USING (user_id) GROUP BY 1, 2, 3
    )
    """,
    """
    cohorts AS (
        SELECT g.source, g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_users,
               coalesce(m.inc, 0) AS inc,
               sum(coalesce(m.inc, 0)) OVER w AS cum,
               sum(coalesce(f.new_payers, 0)) OVER w AS cumulative_payers
        FROM grid g
        LEFT JOIN monthly m ON m.source = g.source AND m.cohort_month = g.cohort_month
                           AND m.months_since = g.months_since
        LEFT JOIN firsts f ON f.source = g.source AND f.cohort_month = g.cohort_month
                          AND f.months_since = g.months_since
        WINDOW w AS (PARTITION BY g.source, g.cohort_month ORDER BY g.months_since
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    )
    """,
)

COHORT_REVENUE_BY_SOURCE_SQL = statement(
    *_COHORTS,
    final="""
    SELECT source, cohort_month, months_since, cohort_users, CAST(inc AS DOUBLE) AS revenue_usd,
           CAST(cum AS DOUBLE) AS cumulative_revenue_usd, CAST(cum AS DOUBLE) / cohort_users
               AS cumulative_revenue_per_user,
           cumulative_payers
    FROM cohorts
    """,
)

PAYBACK_BY_SOURCE_SQL = statement(
    *_COHORTS,
    _SPEND, _ACQUISITION, _USERS,
    """
    cac AS (
        SELECT source, total_spent_acquisition_corrected / user_tot_number AS cac
        FROM acquisition JOIN users USING (source)
    )
    """,
    """
    pooled AS (
        SELECT source, months_since, sum(cohort_users) AS users, sum(cum) AS cum, sum(inc) AS inc
        FROM cohorts GROUP BY 1, 2
    )
    """,
    final="""
    SELECT p.source, c.cac,
           max(CASE WHEN p.months_since = 0 THEN p.users END) AS cohort_users,
           max(p.months_since) AS months_covered,
           CAST(sum(p.inc) AS DOUBLE) / max(CASE WHEN p.months_since = 0 THEN p.users END)
               AS revenue_per_user_to_date,
           min(CASE WHEN CAST(p.cum AS DOUBLE) / p.users >= c.cac THEN p.months_since END) AS payback_months
    FROM pooled p LEFT JOIN (
        SELECT source, CASE WHEN source = 'users_referal' THEN 0.0992 ELSE cac END AS cac FROM cac
    ) c USING (source)
    GROUP BY p.source, c.cac
    """,
)
