"""Declared schemas of the input tables.

A reader checks the stored schema against these declarations and fails on a
missing column or a changed type, so a drifted export never reaches a report.
Extra stored columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_sources": _schema(
        ("user_id", _L), ("inkoming_type", _S), ("registered_at", _TS),
        ("language_code", _S), ("start_param", _S),
    ),
    "paid_actions": _schema(
        ("action_id", _L), ("user_id", _L), ("datetime", _TS), ("action_type", _S),
        ("withdrawal_type", _S), ("cost", _D), ("model", _S), ("tokens_in", _I),
        ("tokens_out", _I), ("ingested_at", _TS),
    ),
    "user_subscriptions": _schema(
        ("subscription_id", _L), ("user_id", _L), ("subscription_type", _S),
        ("start_date", _TS), ("end_date", _TS), ("created_at", _TS),
    ),
    "income_ledger": _schema(
        ("payment_id", _L), ("source_name_user_id", _L), ("purpose", _S), ("details", _S),
        ("recieved", _D), ("recieved_currency", _S), ("datetime", _TS), ("payload", _S),
    ),
    "ad_campaigns": _schema(
        ("entry_id", _L), ("campain_name", _S), ("spend_date", _DATE),
        ("total_cost", _D), ("channel", _S),
    ),
    "referral_program": _schema(
        ("referal_id", _L), ("user_id", _L), ("datetime", _TS), ("user", _S),
    ),
    "referral_actions": _schema(
        ("referal_id", _L), ("datetime", _TS), ("status", _S), ("invited_user_id", _L),
    ),
    "free_grants": _schema(
        ("grant_id", _L), ("user_id", _L), ("granted_at", _TS), ("kind", _S), ("details", _S),
        ("actions_granted", _L), ("actions_used", _L), ("full_cost_usd", _D),
    ),
    "referral_rewards": _schema(
        ("reward_id", _L), ("referal_id", _L), ("user_id", _L), ("rewarded_at", _TS),
        ("invited_user_id", _L), ("reward_type", _S), ("cost_usd", _D),
    ),
    "source_assumptions": _schema(
        ("inkoming_type", _S), ("profit_margin", _D), ("cost_of_free_packages_usd", _D),
        ("cost_of_free_gifts_usd", _D), ("cost_on_api_free_subscription_usd", _D),
        ("avg_pct_spent_from_package", _D), ("avg_pct_spent_from_gift", _D),
        ("avg_package_price_usd", _D), ("cac", _D),
    ),
}

# Key of each fact table: rows equal in the key are copies of one fact.
KEYS: dict[str, str] = {
    "paid_actions": "action_id",
    "user_subscriptions": "subscription_id",
    "income_ledger": "payment_id",
    "ad_campaigns": "entry_id",
    "referral_program": "referal_id",
    "free_grants": "grant_id",
    "referral_rewards": "reward_id",
}

# The seven base tables of the report (the finance assumptions are a lookup).
BASE_TABLES: tuple[str, ...] = (
    "user_sources", "paid_actions", "user_subscriptions", "income_ledger",
    "ad_campaigns", "referral_program", "referral_actions",
)


class SchemaDriftError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType | None = None) -> None:
    declared = declared or SCHEMAS[name]
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDriftError(f"table {name}: " + "; ".join(problems))
