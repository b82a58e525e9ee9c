"""How many users come back, from ``uid, day`` rows (day = days since 1970-01-01)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_users(activity: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per day with activity, the distinct users of the last 1, 7, ... days as
    ``active_<n>d``.

    A user counts from each active day until the period ends or the next
    active day takes over, so only the changes of the counts are shuffled and
    no user's days are multiplied by the length of a period."""
    following = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))
    days = activity.select("uid", "day").distinct().withColumn("following", following)

    def change(day: Column, by: dict[int, int]) -> Column:
        return F.struct(day.alias("day"), F.lit(by is everyone).alias("seen"), *(F.lit(by.get(n, 0)).alias(f"active_{n}d") for n in periods))

    everyone = dict.fromkeys(periods, 1)
    starts = change(F.col("day"), everyone)
    ends = [change(F.least(F.col("day") + n, F.col("following")), {n: -1}) for n in periods]
    changes = days.select(F.inline(F.array(starts, *ends)))
    per_day = changes.groupBy("day").agg(F.max("seen").alias("seen"), *(F.sum(f"active_{n}d").alias(f"active_{n}d") for n in periods))
    # One row per calendar day is left, however many users there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("day", "seen", *(F.sum(f"active_{n}d").over(so_far).alias(f"active_{n}d") for n in periods))
    return totals.where("seen").withColumn("day", F.date_from_unix_date("day")).drop("seen")


def weekly_retention(activity: DataFrame) -> DataFrame:
    """Per week of first activity (its Monday) and weeks since then: the
    cohort's users, those active in that week, and their share."""
    week = (F.col("day") - F.pmod(F.col("day") + 3, F.lit(7))).alias("week")  # day 0 was a Thursday
    weeks = activity.select("uid", week).distinct()
    later = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("uid")))
    counts = later.groupBy("cohort", ((F.col("week") - F.col("cohort")) / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("active_users"))
    cohort_users = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", cohort_users).select(
        F.date_from_unix_date("cohort").alias("cohort_week"), "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"))


def median(values: Column) -> Column:
    """Of a sorted array; the mean of the middle two if their number is even."""
    size = F.size(values)
    middle = lambda place: F.get(values, F.floor(place / 2).cast("int")).cast("double")
    return (middle(size - 1) + middle(size)) / 2


def unusual_days(counts: DataFrame, weeks: int = 8, least: int = 4, times: float = 5.0) -> DataFrame:
    """Days of (uid, day, clicks) on which a user's clicks differ from what is
    usual on that weekday: the median of the ``weeks`` before, of which ``least``
    must be known.  The difference is more than so many ``times`` the median
    deviation (1 at least).

    A day counts once, with its most clicks; null clicks are no count."""
    days = counts.where("clicks IS NOT NULL").groupBy("uid", "day").agg(F.max("clicks").alias("clicks"))
    number = F.unix_date("day")
    before = Window.partitionBy("uid", number % 7).orderBy(number).rangeBetween(-7 * weeks, -1)
    days = days.withColumn("_before", F.sort_array(F.collect_list("clicks").over(before))).where(F.size("_before") >= least)
    days = days.withColumn("usual", median(F.col("_before")))
    away = F.sort_array(F.transform("_before", lambda clicks: F.abs(clicks - F.col("usual"))))
    days = days.withColumn("_away", away).withColumn("spread", median(F.col("_away")))
    return days.where(F.abs(F.col("clicks") - F.col("usual")) > times * F.greatest("spread", F.lit(1.0))).select("uid", "day", "clicks", "usual", "spread")
