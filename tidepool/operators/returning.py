"""How likely users are to come back in a given week, learned from earlier weeks."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_WEEKS = 4
RECENT_DAYS = (7, 14, 28, 56)
FEATURES = ["silent", "known", "share", *(f"days_{n}" for n in RECENT_DAYS)]


def habits(activity: DataFrame, weeks: list[int]) -> DataFrame:
    """For each of the ``weeks`` (their first day) and each user (uid, day) seen
    before it: FEATURES of the days before the week, and ``returned``, whether the
    user is active in it.  Repeated days change nothing."""
    days = activity.select("uid", "day").distinct().select("*", F.explode(F.array(*map(F.lit, weeks))).alias("week")).where("day < week + 7")
    ago = F.when(F.col("day") < F.col("week"), F.col("week") - F.col("day"))  # null in the week itself
    found = days.groupBy("week", "uid").agg(F.min(ago).alias("last"), F.max(ago).alias("first"), F.count(ago).alias("all"), F.coalesce(F.max(ago.isNull()), F.lit(False)).alias("returned"),
                                            *(F.log1p(F.count_if(ago <= n)).alias(f"days_{n}") for n in RECENT_DAYS))
    return found.where("last IS NOT NULL").select("week", "uid", "returned", F.log("last").alias("silent"), F.log("first").alias("known"),
                                                  (F.col("all") / F.col("first")).alias("share"), *(f"days_{n}" for n in RECENT_DAYS))


def return_chances(activity: DataFrame, week: int) -> DataFrame:
    """``uid, probability, returned`` of all users seen before ``week``.

    A logistic regression is fitted on the weeks before, each judged by the days
    before it, so that nothing from ``week`` on reaches a probability.  Without
    any earlier week to learn from, all have an even chance."""
    earlier = habits(activity.where(F.col("day") < week), [week - 7 * i for i in range(1, TRAINING_WEEKS + 1)]).withColumn("label", F.col("returned").cast("double"))
    earlier = earlier.checkpoint()
    users = habits(activity, [week])
    if earlier.isEmpty():
        return users.select("uid", F.lit(0.5).alias("probability"), "returned")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001, maxIter=100)]).fit(earlier)
    # Sums depend on the order of rows in their last digits.
    return model.transform(users).select("uid", F.round(vector_to_array("probability")[1], 6).alias("probability"), "returned")
