"""Features and findings from the ratings, the text topic and the daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import activity
from tidepool.operators.history import with_history
from tidepool.operators.returning import return_chances
from tidepool.operators.search import best_articles
from tidepool.operators.words import collocations, neighbours, text_lines
from tidepool.plans.misc import SEARCH_TOKEN_PAIRS_SQL, search_pairs
from tidepool.plans.ratings import LOAD_RATINGS_STRICT_SQL, strict_ratings
from tidepool.plans.trends import articles, user_days
from tidepool.plans.words import TEXT_TOPIC, WORDS_SQL
from tidepool.sources.tables import read_table
from tidepool.sources.topics import read_topics

# --- relational definitions (DuckDB) -----------------------------------------

# Each rating with number and mean of its item's and its user's earlier ratings.
RATINGS_WITH_HISTORY_SQL = f"""
SELECT user_id, item_id, rating, time, count(*) OVER i AS item_ratings, avg(rating::DOUBLE) OVER i AS item_mean,
       count(*) OVER u AS user_ratings, avg(rating::DOUBLE) OVER u AS user_mean
FROM ({LOAD_RATINGS_STRICT_SQL})
WINDOW i AS (PARTITION BY item_id ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Neighbouring words by log-likelihood ratio of the four counts of their table.
WORD_COLLOCATIONS_SQL = f"""
WITH pairs AS (SELECT word AS first_word, lead(word) OVER (PARTITION BY "partition", "offset" ORDER BY pos) AS second_word
               FROM ({WORDS_SQL}) WHERE word <> ''),
     counts AS (SELECT first_word, second_word, count(*)::DOUBLE AS n FROM pairs WHERE second_word IS NOT NULL GROUP BY 1, 2),
     sums AS (SELECT *, sum(n) OVER (PARTITION BY first_word) AS f, sum(n) OVER (PARTITION BY second_word) AS s, sum(n) OVER () AS a FROM counts),
     cells AS (SELECT *, unnest([n, f - n, s - n, a - f - s + n]) AS o, unnest([f * s, f * (a - s), (a - f) * s, (a - f) * (a - s)]) / a AS e FROM sums)
SELECT first_word, second_word, n::BIGINT AS n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells WHERE n >= 5 AND n > f * s / a GROUP BY 1, 2, 3 HAVING score >= 10.83
"""

# Days that leave the median of the same weekday in the eight weeks before.
UNUSUAL_DAYS_SQL = """
WITH days AS (SELECT uid, day::DATE AS day, max(clicks) AS clicks FROM daily_counts GROUP BY 1, 2 HAVING max(clicks) IS NOT NULL),
     earlier AS (SELECT d.*, b.clicks AS past, median(b.clicks) OVER (PARTITION BY d.uid, d.day) AS usual, count(*) OVER (PARTITION BY d.uid, d.day) AS known
                 FROM days d JOIN days b ON b.uid = d.uid AND d.day - b.day BETWEEN 1 AND 56 AND (d.day - b.day) % 7 = 0)
SELECT uid, day, clicks, usual, median(abs(past - usual)) AS spread FROM earlier WHERE known >= 4
GROUP BY 1, 2, 3, 4 HAVING abs(clicks - usual) > 5 * greatest(spread, 1)
"""


# The ten best articles for each search, by whole words.
NEWS_SEARCH_RESULTS_SQL = f"""
WITH asked AS (SELECT lower(search_word) AS search_word, lower(lang) AS lang, count(*) AS searches FROM ({SEARCH_TOKEN_PAIRS_SQL})
               WHERE search_word <> '' AND lang <> '' GROUP BY 1, 2),
     cells AS (SELECT row_key, qualifier, arg_max(value, ts) AS value FROM wide_cells
               WHERE (family, qualifier) IN (('info', 'title'), ('info', 'lang'), ('info', 'body'), ('stats', 'views')) GROUP BY 1, 2),
     articles AS (SELECT row_key, max(try(decode(value))) FILTER (qualifier = 'title') AS title, max(try(decode(value))) FILTER (qualifier = 'lang') AS lang,
                         max(try(decode(value))) FILTER (qualifier = 'body') AS body, max(hex(value)) FILTER (qualifier = 'views' AND octet_length(value) = 8) AS views
                  FROM cells GROUP BY 1),
     words AS (SELECT row_key, title, lower(lang) AS lang, views, unnest(string_split(lower(coalesce(title, '')), ' ') || string_split(lower(coalesce(body, '')), ' ')) AS search_word
               FROM articles),
     hits AS (SELECT lang, search_word, searches, row_key, title, views, count(*) AS hits FROM words JOIN asked USING (lang, search_word) GROUP BY ALL)
SELECT lang, search_word, pos::INTEGER AS pos, row_key, title, hits, searches
FROM (SELECT *, row_number() OVER (PARTITION BY lang, search_word ORDER BY hits DESC, views DESC NULLS LAST, row_key) AS pos FROM hits) WHERE pos <= 10
"""


def ratings_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with what was known of its item and its user just before it."""
    ratings = strict_ratings(spark, data_dir)[0].select("user_id", "item_id", "rating", "time")
    known = with_history(ratings, "item_id", "time", "rating", "item_ratings", "item_mean")
    return with_history(known, "user_id", "time", "rating", "user_ratings", "user_mean")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and fixed phrases of the text topic: words that stand side by side
    more often than chance explains."""
    return collocations(neighbours(text_lines(read_topics(spark, data_dir, [TEXT_TOPIC]))))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a user clicked far more or less than they do on that weekday."""
    return activity.unusual_days(read_table(spark, data_dir, "daily_counts").withColumn("day", F.to_date("day")))


def news_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten news articles that answer each search of the log best."""
    return best_articles(search_pairs(read_table(spark, data_dir, "search_lines"))[0], articles(read_table(spark, data_dir, "wide_cells")))


def predict_returning_users(spark: SparkSession, data_dir: str, week: date = date(2026, 2, 23)) -> DataFrame:
    """Every known user's chance of being active in the week that starts on the
    given Monday, learned from the click history before it."""
    return return_chances(user_days(read_table(spark, data_dir, "click_history")), (week - date(1970, 1, 1)).days)
