"""Unit economics of a paid chat assistant, computed with Spark DataFrames.

From users and their acquisition sources, billable actions, subscription periods,
payments, advertising spend and referral links, the library computes revenue,
serving cost, free-quota use, referral activity, conversion, acquisition cost and
customer lifetime value per acquisition source, plus activity, retention and
finance reports.  Every job is a lazy DataFrame plan; :mod:`unitecon.jobs` wires
each one to a folder of Parquet tables.
"""

from unitecon.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
