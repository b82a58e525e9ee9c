"""Whole-word search over the articles of the news table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_articles(searches: DataFrame, articles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` articles that answer each of the ``searches`` (search_word, lang)
    best: those in its language that hold the word, by number of hits, views and
    row key.  Case is ignored; ``searches`` in the result counts equal ones.

    Only words that someone searched for are counted, each in its article before
    any shuffle, and every task keeps no more than ``n`` articles of a search."""
    asked = searches.select(F.lower("lang").alias("lang"), F.lower("search_word").alias("search_word")).where("lang <> '' AND search_word <> ''")
    asked = asked.groupBy("lang", "search_word").agg(F.count(F.lit(1)).alias("searches"))
    text = F.concat_ws(" ", "title", "body")
    words = articles.select("row_key", F.lower("lang").alias("lang"), F.explode(F.split(F.lower(text), " ")).alias("search_word"))
    hits = words.join(asked, ["lang", "search_word"]).groupBy("lang", "search_word", "searches", "row_key").agg(F.count(F.lit(1)).alias("hits"))
    found = hits.join(articles.select("row_key", "title", "views"), "row_key")
    place = F.row_number().over(Window.partitionBy("lang", "search_word").orderBy(F.desc("hits"), F.desc_nulls_last("views"), "row_key"))
    return found.withColumn("pos", place).where(F.col("pos") <= n).select("lang", "search_word", "pos", "row_key", "title", "hits", "searches")
