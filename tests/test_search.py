from tidepool.operators.search import best_articles


def test_whole_words_in_the_language(spark):
    searches = spark.createDataFrame([("News", "EN"), ("news", "en"), ("rain", "de"), ("", "en"), ("none", "en")], "search_word string, lang string")
    articles = spark.createDataFrame([
        (b"\x80", "News news", "En", "no newsflash", 1), (b"\x01", "x", "en", "news  NEWS", 1), (b"c", "news", "en", None, None), (b"d", "news", "en", None, -5),
        (b"e", "news", "de", "rain", 1), (b"f", None, None, "news", 1), (b"g", "news,", "en", "", 9)], "row_key binary, title string, lang string, body string, views bigint")
    found = best_articles(searches, articles, n=3).orderBy("lang", "pos").collect()
    assert [(r.lang, r.search_word, r.pos, bytes(r.row_key), r.hits, r.searches) for r in found] == [
        ("de", "rain", 1, b"e", 1, 1), ("en", "news", 1, b"\x01", 2, 2), ("en", "news", 2, b"\x80", 2, 2), ("en", "news", 3, b"d", 1, 2)]
