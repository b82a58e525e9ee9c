import hashlib
import random

from pyspark.sql import functions as F

from tidepool.llm import byte_bpe


def test_cuts_never_change_the_ids():
    encoding, tokens = byte_bpe.load_encoding(byte_bpe.default_ranks())
    dice = random.Random(3)
    parts = ["word ", "it's", "  ", "\n\n", "12345", "...!?", "é", "语言", " ", "'", " ", "x" * 70, "🙂", "\t", "we'll "]
    for _ in range(150):
        text = "".join(dice.choice(parts) for _ in range(dice.randrange(0, 200)))
        ids = byte_bpe.encode_text(text, byte_bpe.default_ranks(), chunk=50, overlap=8)
        assert ids == encoding.encode_ordinary(text)
        assert b"".join(tokens[i] for i in ids) == text.encode()
    for text in ("a" * 1000, " " * 1000, "é" * 500 + " b" * 300):
        assert byte_bpe.encode_text(text, byte_bpe.default_ranks(), chunk=50, overlap=8) == encoding.encode_ordinary(text)


def test_long_white_space(monkeypatch):
    path = byte_bpe.default_ranks()
    encoding, tokens = byte_bpe.load_encoding(path)
    monkeypatch.setattr(byte_bpe, "LONG", 20)
    monkeypatch.setattr(byte_bpe, "LONG_SPACE", byte_bpe.regex.compile(r"\s{20,}"))
    for text in ("a" + " " * 50 + "b", " " * 50, "\n" * 30 + "\t.", "x" + " " * 30, " \n" * 20 + "it" + " " * 25 + "'s", " " * 19 + "a" + "\u2003" * 21 + "é"):
        assert byte_bpe.encode_text(text, path) == encoding.encode_ordinary(text)
    monkeypatch.undo()
    ids = byte_bpe.encode_text("a" + " " * 2_000_000 + "b", path)
    assert b"".join(tokens[i] for i in ids) == b"a" + b" " * 2_000_000 + b"b"
    assert ids[-1:] == encoding.encode_ordinary(" b") and ids[:1] == encoding.encode_ordinary("a")


def test_documents_round_trip(spark, tmp_path):
    rows = [(1, "Hello, it's 2024."), (2, None), (3, ""), (4, "many words " * 9000), (4, "many words " * 9000)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("other")).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(r) for r in byte_bpe.encode_documents(spark, str(tmp_path)).collect())
    encoding, _ = byte_bpe.load_encoding(byte_bpe.default_ranks())
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert found == sorted(expected)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_bpe.encode_documents(spark, str(tmp_path)).count() == 0
