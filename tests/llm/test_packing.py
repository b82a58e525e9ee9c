import os
import random
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm import packing


@lru_cache
def whole_text_tokenizer():
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference(text):
    return [*whole_text_tokenizer().encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_words_encode_like_whole_texts():
    dice = random.Random(4)
    parts = ["Word", " ", "\n", "\t", " ́", "é", "it's", "42", "<|endoftext|>", " ", "語", "Σ", "!?", "\x1c", " ", "'", "İ"]
    texts = ["".join(dice.choice(parts) for _ in range(40)) for _ in range(200)]
    assert [[*ids, 2] for ids in packing.load_tokenizer(packing.default_vocabulary()).encode(texts)] == [reference(text) for text in texts]


def test_each_different_word_is_encoded_once(monkeypatch):
    """However often words occur, in whatever case, and whatever marks follow them."""
    tokenizer, asked = packing.WordTokenizer(packing.default_vocabulary()), []
    encode = tokenizer.of_letters
    monkeypatch.setattr(tokenizer, "of_letters", lambda word: asked.append(word) or encode(word))
    texts = ["Été word, Word. WORD!", "word été; 힠. \u1112\u1175\u11bd. \ufb2a."] * 500
    assert [[*ids, 2] for ids in tokenizer.encode(texts)] == [reference(text) for text in texts]
    assert sorted(asked) == sorted({"word", "été", "힠"})


def check(rows, found, length):
    documents, sequences = {}, {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for doc_id, text in rows:
        pieces = sorted(documents[doc_id])
        assert [i for _, ids, _ in pieces for i in ids] == reference(text) and pieces[0][2] == len(reference(text))
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length and end & (end - 1) == 0
    assert len(documents) == len(rows)


def test_every_token_once_and_no_padding(spark):
    dice = random.Random(6)
    rows = [(i, " ".join(dice.choice("ab cd ef gh ij kl".split()) for _ in range(dice.randrange(60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "very long text " * 5000), (None, "no id")]
    documents = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, length int")
    check(rows, packing.pack(documents, length=64, shard_tokens=3000).collect(), 64)
    assert packing.pack(documents.limit(0)).count() == 0


def test_neighbours_share_terms():
    dice = np.random.default_rng(1)
    topics = dice.integers(0, 8, 400)
    documents = [dice.integers(0, 50, 60).astype(np.uint32) + np.uint32(50 * topic) for topic in topics]
    found = np.bincount(np.concatenate([np.unique(ids) for ids in documents]))
    order = list(packing.reading_order(documents, 256, packing.corpus_of(found, 400, 400 * 60)))
    assert sorted(order) == list(range(400))
    assert np.mean(topics[order[1:]] == topics[order[:-1]]) > 0.9


def test_neighbours_share_only_weak_terms():
    """Of the first document's 61 terms, the one that another shares is the most frequent."""
    terms = lambda *ids: np.array(ids, np.uint32)
    documents = [terms(5, *range(100, 160)), terms(*range(200, 230)), terms(*range(300, 330)), terms(5, *range(400, 430))]
    found = np.bincount(np.concatenate(documents))
    assert list(packing.reading_order(documents, 4096, packing.corpus_of(found, 4, 151)))[:2] == [0, 3]


def test_real_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    check([(r.doc_id, r.text) for r in documents.collect()], packing.pack(documents).collect(), packing.LENGTH)


def test_related_documents_of_different_files_meet(spark, tmp_path):
    """Made-up documents on 40 topics, each written to a file of its own."""
    dice = random.Random(2)
    word = lambda: "".join(dice.choice("abcdefghijklmnoprstuvw") for _ in range(6))
    common, topics = [word() for _ in range(300)], [[word() for _ in range(12)] for _ in range(40)]
    rows = [(40 * i + topic, " ".join(dice.choice(topics[topic] if dice.random() < 0.5 else common) for _ in range(80))) for i in range(8) for topic in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").write.parquet(f"{tmp_path}/documents")
    # A shard holds a tenth of the documents, so that it can't hold all of them by chance.
    found = packing.pack(spark.read.parquet(f"{tmp_path}/documents"), length=1024, shard_tokens=10_000).orderBy("sequence_id", "offset").collect()
    order = [r.doc_id for r in found if r.start == 0]
    assert len(order) == 320 and len({r.sequence_id for r in found}) > 50
    assert np.mean([a % 40 == b % 40 for a, b in zip(order, order[1:])]) > 0.5
