"""Shared pieces of the DuckDB statements that restate the reports in SQL.

Each statement reads the raw tables under their own names.  ``INPUTS`` defines
the cleaned inputs every statement starts from: the user-source pairs, one row
per action, period, payment and campaign entry, and payments in US dollars.
"""

from __future__ import annotations


def msum(expr: str) -> str:
    """Exact money sum, as the DataFrame code computes it."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,10))) AS DOUBLE)"


INPUTS = """
pairs AS (
    SELECT user_id, coalesce(inkoming_type, 'unknown') AS source, min(registered_at) AS first_seen
    FROM user_sources GROUP BY 1, 2
),
actions AS (SELECT DISTINCT * FROM paid_actions),
periods AS (SELECT DISTINCT * FROM user_subscriptions),
payments AS (SELECT DISTINCT * FROM income_ledger),
campaigns AS (SELECT DISTINCT * FROM ad_campaigns),
usd AS (
    SELECT payment_id, source_name_user_id AS user_id, purpose, details,
           purpose || ' ' || details AS combined_paid_for_name,
           CASE WHEN recieved_currency = 'RUB' THEN recieved / 100.0
                WHEN recieved_currency = 'XTR' THEN recieved / 80.0
                ELSE 0.0 END AS income_usd,
           recieved, recieved_currency, datetime
    FROM payments
)
"""


def statement(*ctes: str, final: str) -> str:
    """``WITH`` the shared inputs and the given CTEs, then the final select."""
    parts = [INPUTS.strip(), *[c.strip() for c in ctes]]
    return "WITH " + ",\n".join(parts) + "\n" + final.strip() + "\n"
