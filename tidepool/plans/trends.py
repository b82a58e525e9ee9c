"""Reports on what changes over time or is liked most: returning users,
trending words and films, and the news table behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.binary import utf8_text
from tidepool.functions.clicks import decode_clicks
from tidepool.operators import activity
from tidepool.operators.clicks import CLICK_TOPICS, whole_event_time
from tidepool.operators.ratings import mark_positional
from tidepool.operators.words import text_lines, word_counts
from tidepool.plans.words import TEXT_TOPIC
from tidepool.sources.tables import read_table
from tidepool.sources.topics import read_topics

DAY_MS = 86_400_000


def user_days(records: DataFrame) -> DataFrame:
    """``uid, day`` of click records with a user and a whole event time from 1970 to 9999."""
    day = F.floor(whole_event_time() / DAY_MS).cast("int")
    # A filter moves down to the scan and parses every payload again, but not past a generator.
    found = decode_clicks(records.select("value")).select(F.inline_outer(F.array(F.struct("uid", day.alias("day")))))
    return found.where("uid IS NOT NULL AND day IS NOT NULL")


def click_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """User days of the click history and the current click topics."""
    records = read_table(spark, data_dir, "click_history").select("value")
    return user_days(records.unionByName(read_topics(spark, data_dir, CLICK_TOPICS).select("value")))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, distinct users active that day, in the last 7 and in the last 28 days."""
    return activity.rolling_users(click_activity(spark, data_dir))


def user_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each week's newcomers come back in every later week."""
    return activity.weekly_retention(click_activity(spark, data_dir))


def rising_words(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per day but the first, the ``n`` words whose count rose most since the day before."""
    lines = lines.withColumn("day", F.floor(F.unix_millis("timestamp") / DAY_MS).cast("int"))
    first = lines.agg(F.min("day")).first()[0]
    counts = word_counts(lines, ["day"]).where("word <> ''")
    # Each count is also the next day's earlier count, so no join is needed.
    both = counts.select("word", F.explode(F.array(F.struct("day", "n", F.lit(0).cast("bigint").alias("previous_n")),
                                                   F.struct((F.col("day") + 1).alias("day"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("previous_n")))).alias("c"))
    rises = both.groupBy("c.day", "word").agg(F.sum("c.n").alias("n"), F.sum("c.previous_n").alias("previous_n")).withColumn("rise", F.col("n") - F.col("previous_n"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    top = rises.where((F.col("rise") > 0) & (F.col("day") > F.lit(first))).withColumn("pos", place).where(F.col("pos") <= n)
    return top.select(F.date_from_unix_date("day").alias("day"), "pos", "word", "n", "previous_n", "rise")


def daily_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of the text topic that rose most, for each day."""
    return rising_words(text_lines(read_topics(spark, data_dir, [TEXT_TOPIC])))


def liked_films(ratings: DataFrame, movies: DataFrame, n: int = 10, liked_above: float = 2.5) -> DataFrame:
    """Per genre, the ``n`` films that most users like by their latest rating.

    ``ratings`` are read by position (user, film, rating, time)."""
    time = F.when(F.col("_src_3").rlike(r"^[0-9]+\z"), F.col("_src_3").try_cast("decimal(38,0)"))
    latest = mark_positional(ratings).where("ok").groupBy("user_id", "item_id").agg(F.max(F.struct(time.alias("time"), "rating")).alias("last"))
    counts = latest.groupBy(F.col("item_id").alias("film_id")).agg(F.count_if(F.col("last.rating") > liked_above).alias("likes"), F.count("*").alias("raters"))
    film_id = F.when(F.col("movieid").rlike(r"^-?[0-9]+\z"), F.col("movieid").try_cast("decimal(38,0)").try_cast("int"))
    films = movies.select(film_id.alias("film_id"), "title", "genres").where("film_id IS NOT NULL")
    titles = films.groupBy("film_id").agg(F.min("title").alias("title"))
    genres = films.select("film_id", F.explode(F.split("genres", r"\|")).alias("genre")).where("genre <> ''").distinct()
    place = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("likes"), "film_id"))
    top = genres.join(counts.where("likes > 0").join(titles, "film_id"), "film_id").withColumn("pos", place).where(F.col("pos") <= n)
    return top.select("genre", "pos", "film_id", "title", "likes", "raters")


def most_liked_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films of each genre that most users like."""
    return liked_films(read_table(spark, data_dir, "film_ratings"), read_table(spark, data_dir, "movies"))


def articles(cells: DataFrame) -> DataFrame:
    """One typed row per row key from the current values of its cells."""
    def current(family: str, qualifier: str):
        here = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        return F.max(F.when(here, F.struct("ts", "value")))["value"]

    rows = cells.groupBy("row_key").agg(*(current("info", name).alias(name) for name in ("title", "lang", "url", "body")),
                                        current("stats", "views").alias("views"), F.max("ts").alias("last_ts"))
    views = F.when(F.length("views") == 8, F.conv(F.hex("views"), 16, -10).cast("bigint"))
    return rows.select("row_key", *(utf8_text(F.col(name)).alias(name) for name in ("title", "lang", "url", "body")), views.alias("views"), "last_ts")


def news_table_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-column news table as one plain row per article."""
    return articles(read_table(spark, data_dir, "wide_cells"))
