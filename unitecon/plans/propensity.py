"""How likely users who have not paid yet are to pay soon.

Users are described by a few coarse facts, so all of them fall into a limited number of
cells, whatever their number.  The model is fitted on how many users of each cell went on
to pay after earlier cut-off dates.  It depends only on these counts, never on the order
or the storage of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.functions import micros_between
from unitecon.settings import DEFAULTS, Settings
from unitecon.sources.workspace import materialize

# Cut-off dates the model learns from, one window before the other.
LESSONS = 4
# Every so many users are kept out of the fit to measure the model on.
HELD_OUT = 5
# Upper bounds of the steps in which each fact counts.
AGE_DAYS = (1, 2, 4, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 60)
IDLE_DAYS = (2, 7, 14, 30)
ACTIONS = (1, 4, 12)
TRIAL_DAYS = (-7, -3, 0, 2, 5, 10, 20)
FACTS = ["age", "idle", "actions", "trial"]


def _step(value: Column, bounds: tuple[int, ...], missing: int) -> Column:
    """Number of bounds that a value has reached; ``missing`` for no value."""
    reached = sum((F.when(value >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    return F.when(value.isNull(), F.lit(missing)).otherwise(reached).cast("double")


def _days(start: str, end: Column) -> Column:
    return micros_between(F.col(start), end) / F.lit(86_400_000_000)


def candidates(users: DataFrame, activity: DataFrame, trials: DataFrame, payers: DataFrame, cut: datetime) -> DataFrame:
    """Users registered but without a payment before ``cut``, with the facts known then.

    ``activity`` has a row per user and day with ``n`` actions and the ``last`` of them.
    """
    at = F.lit(cut).cast("timestamp_ntz")
    known = users.where(F.col("registered") < at).join(payers.where(F.col("first_payment") < at), "user_id", "left_anti")
    # Nobody looks back further than the facts do.
    acts = activity.where(F.col("last") < at).groupBy("user_id").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    trial = trials.where(F.col("start_date") < at).groupBy("user_id").agg(F.max("end_date").alias("trial_end"))
    return known.join(acts, "user_id", "left").join(trial, "user_id", "left").select(
        "user_id",
        _step(_days("registered", at), AGE_DAYS, 0).alias("age"),
        _step(_days("last", at), IDLE_DAYS, len(IDLE_DAYS) + 1).alias("idle"),
        _step(F.coalesce("n", F.lit(0)), ACTIONS, 0).alias("actions"),
        _step(_days("trial_end", at), TRIAL_DAYS, len(TRIAL_DAYS) + 1).alias("trial"),
    )


def fit(cells: DataFrame) -> PipelineModel:
    """A logistic regression on cells of users: facts, ``paid`` (0 or 1) and ``users``.

    Two half users keep the fit defined where nobody has paid, or everybody.  The cells
    are few and sorted into one partition, so equal counts give an equal model.
    """
    nobody = cells.sparkSession.createDataFrame([(0.0,) * len(FACTS) + (p, 0.5) for p in (0.0, 1.0)], cells.select(*FACTS, "paid", "users").schema)
    rows = cells.select(*FACTS, "paid", "users").unionByName(nobody).coalesce(1).sortWithinPartitions(*FACTS, "paid", "users")
    encoded = [f"{f}_step" for f in FACTS]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=FACTS, outputCols=encoded, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(labelCol="paid", weightCol="users", regParam=1e-4, standardization=False),
    ]).fit(rows)


def score(users: DataFrame, model: PipelineModel) -> DataFrame:
    """``users`` (with their facts) and ``pay_probability``."""
    found = model.transform(users).withColumn("pay_probability", vector_to_array("probability")[1])
    return found.select(*users.columns, "pay_probability")


def quality(cells: DataFrame, model: PipelineModel) -> DataFrame:
    """One row: users and payers of ``cells``, payers expected by the model, and how often
    a payer scores higher than another user (``auc``; NULL without both)."""
    scored = materialize(score(cells, model))
    sums = scored.agg(F.sum("users").alias("users"), F.sum(F.expr("users * paid")).alias("payers"), F.sum(F.expr("users * pay_probability")).alias("expected_payers"))
    row = sums.first()
    both = row["payers"] and row["payers"] < row["users"]
    measure = BinaryClassificationEvaluator(rawPredictionCol="pay_probability", labelCol="paid", weightCol="users", numBins=0)
    return sums.withColumn("auc", F.lit(measure.evaluate(scored) if both else None).cast("double"))


def payer_propensity(
    user_sources: DataFrame, actions: DataFrame, periods: DataFrame, payments: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """``user_id, pay_probability``: a first payment within the payer window after the cut-off.

    The cut-off lies one window before the day of the last payment, so the outcome of the
    estimate is in the data; only what happened before it is used.  The fitted model goes
    to ``<folder>/model`` and its quality on users kept out of the fit to ``<folder>/quality``.
    """
    spark, window = user_sources.sparkSession, timedelta(days=settings.payer_window_days)
    latest = payments.agg(F.max("datetime")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "user_id long, pay_probability double")
    cut = datetime.combine(latest.date(), datetime.min.time()) - window
    before = F.lit(cut).cast("timestamp_ntz")

    users = user_sources.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("registered_at").alias("registered"))
    users = materialize(users.where(F.col("registered") < before))
    payers = payments.where(F.col("datetime") < before).groupBy(F.col("source_name_user_id").alias("user_id")).agg(F.min("datetime").alias("first_payment"))
    payers = materialize(payers)
    # Cut-offs are at midnight, so days are whole on either side of them.
    activity = actions.where(F.col("datetime") < before).select("action_id", "user_id", "datetime").distinct()
    activity = materialize(activity.groupBy("user_id", F.to_date("datetime").alias("day")).agg(F.count("*").alias("n"), F.max("datetime").alias("last")))
    trials = materialize(periods.where((F.col("start_date") < before) & (F.col("subscription_type") == settings.free_tier)).select("user_id", "start_date", "end_date"))

    lessons = None
    for k in range(1, LESSONS + 1):
        then = candidates(users, activity, trials, payers, cut - k * window)
        soon = payers.where(F.col("first_payment") < F.lit(cut - (k - 1) * window).cast("timestamp_ntz")).select("user_id", F.lit(1.0).alias("paid"))
        then = then.join(soon, "user_id", "left").fillna(0.0, ["paid"])
        lessons = then if lessons is None else lessons.unionByName(then)
    held_out = (F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT)) == 0).alias("held_out")
    cells = materialize(lessons.groupBy(*FACTS, "paid", held_out).agg(F.count("*").cast("double").alias("users")))

    model = fit(cells.where("NOT held_out"))
    model.write().save(f"{folder}/model")
    quality(cells.where("held_out"), model).coalesce(1).write.parquet(f"{folder}/quality")
    return score(candidates(users, activity, trials, payers, cut), model).select("user_id", "pay_probability")
