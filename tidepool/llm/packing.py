"""Packing documents into training sequences beside related ones.

Token ids are stored first, and how many documents hold each token is counted
over the whole corpus.  Documents are then sorted by some of their strongest
terms, so that related ones are read together wherever they came from, and
gathered into shards.  Each shard has an inverted index with BM25 weights.  A
sequence starts with a seed document, which retrieves the most related documents
that are not yet used; they fill the sequence in order of their score.  The
document at the end is cut, and its rest starts the next sequence, so that only
the end of a shard is short.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from string import punctuation
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.common import releasing_memory, stored, table, text_or_empty

LENGTH = 4096            # tokens of a sequence
END_OF_DOCUMENT = 2
SHARD_TOKENS = 2 << 20   # documents are gathered up to so many tokens
QUERY_TERMS = 24         # terms of a seed that retrieve others first, those of the highest weight; then the rest do
NEIGHBOURS = 64          # looked up at a time
K1, B = 1.2, 0.75
CACHED_WORDS = 400_000
MARKS = "".join(set(punctuation) - set("'<"))  # after letters, they are encoded apart; apostrophes may join them
PLAIN = rf"^(?P<letters>[^\PL\x{{130}}]+)(?P<marks>[{re.escape(MARKS)}]*)$"  # U+0130 has two characters in lower case
TEXTS = 256               # returned together
CHARACTERS = 16 << 20     # of texts that are encoded together, in bytes
STRONGEST = 8             # terms of a document by which related ones are read together
KEY = ["first", "second", "third"]


def byte_characters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes of Latin-1 as they are and
    the others as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - printable))}


BYTE_CHARACTERS = byte_characters()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def letters_and_marks(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lower-case letters of each word and the marks that follow them, which the
    tokenizer encodes apart; null for words of any other form."""
    found = pc.extract_regex(words, PLAIN)
    letters = pc.utf8_lower(pc.struct_field(found, "letters"))
    # Composing others can leave an accent apart, which would join the marks.
    plain = pc.and_(pa.array([is_normalized("NFC", word) for word in words.to_pylist()], pa.bool_()), letters.is_valid())
    return tuple(pc.if_else(plain, part, None) for part in (letters, pc.struct_field(found, "marks")))


def dealt(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive pieces of ``ids`` of those sizes, in another order, and their sizes."""
    starts, sizes_ = (np.cumsum(sizes) - sizes)[order], sizes[order]
    places = np.repeat(starts - np.cumsum(sizes_) + sizes_, sizes_)
    places += np.arange(len(places))
    return ids[places], sizes_


class WordTokenizer:
    """Token ids by the words of a text.  The tokenizer never joins anything
    across white space, so a word's ids are the same in every text."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.end, self.mark = next((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def of_letters(self, word: str) -> bytes:
        """Ids of lower-case letters, whose bytes the vocabulary writes as characters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def learn_any(self, words: list[str]) -> None:
        """Encode words together, with a special token between them."""
        alone = [word for word in words if "<" in word]
        words = [word for word in words if "<" not in word]
        for start in range(0, len(words), 100):
            some = words[start:start + 100]
            ids = self.ids(self.mark.join([*some, ""]))
            ends = np.flatnonzero(ids == self.end).tolist()
            data = ids.tobytes()
            self.words.update(zip(some, (data[4 * begin:4 * end] for begin, end in zip([0, *(end + 1 for end in ends)], ends))))
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.words.update((word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()) for word in alone)
        self.tokenizer.encode_special_tokens = False

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different words, one after another, and how many each has."""
        letters, marks = letters_and_marks(words)
        first, second = pc.coalesce(letters, words).dictionary_encode(), pc.fill_null(marks, "").dictionary_encode()
        parts = first.dictionary.to_pylist() + second.dictionary.to_pylist()
        if len(self.words) > CACHED_WORDS:  # go on with those in use
            self.words = {part: self.words[part] for part in parts if part in self.words}
        self.learn_any([part for part in {*words.filter(letters.is_null()).to_pylist(), *second.dictionary.to_pylist()} if part not in self.words])
        found = list(map(self.words.get, parts))
        for place in [place for place, ids in enumerate(found) if ids is None]:
            found[place] = self.words[parts[place]] = self.of_letters(parts[place])
        order = np.stack([first.indices.to_numpy(), second.indices.to_numpy() + len(first.dictionary)], axis=1)
        ids, sizes = dealt(np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64) // 4, order.ravel())
        return ids, sizes.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of every text.  Of a few million characters at a time, each different word is looked up once."""
        texts = pa.array(texts, pa.string())
        room = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // CHARACTERS
        bounds = [0, *(np.flatnonzero(np.diff(room)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            words = pc.split_pattern(pc.replace_substring(texts[start:end], "\n", " "), " ")
            numbered = words.flatten().dictionary_encode()
            ids, sizes = dealt(*self.of_words(numbered.dictionary), numbered.indices.to_numpy())
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy()].tolist()
            yield from (ids[begin:end] for begin, end in zip(ends, ends[1:]))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Corpus(NamedTuple):
    """What the weights need to know of all documents: the rarity of each term by
    its number, and the mean length of a document."""
    rarity: np.ndarray
    length: float

    def weights(self, terms: np.ndarray, times: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur so many times in documents of that length."""
        return (self.rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / self.length))).astype(np.float32)


def corpus_of(found: np.ndarray, documents: int, tokens: int) -> Corpus:
    return Corpus(np.log1p((documents - found + 0.5) / (found + 0.5)), tokens / max(documents, 1))


class Index:
    """An inverted index over a shard: the documents of each term, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus) -> None:
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in counted])
        terms, times = (np.concatenate([pair[i] for pair in counted]) for i in (0, 1))
        owners = np.repeat(np.arange(len(documents), dtype=np.int32), sizes)
        weights = corpus.weights(terms, times, np.array([len(ids) for ids in documents])[owners])
        self.count, self.ends = len(documents), np.cumsum(np.bincount(terms))
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[order], weights[order]
        starts = np.cumsum(sizes) - sizes
        self.queries = []
        for start, size in zip(starts, sizes):
            own = weights[start:start + size]
            best = np.argpartition(-own, QUERY_TERMS) if size > QUERY_TERMS else slice(None)
            self.queries.append(terms[start:start + size][best])

    def related(self, seed: int, used: np.ndarray) -> list[int]:
        """Unused documents that share the seed's strongest terms, the most
        related first; if there are none, those that share any other term."""
        terms = self.queries[seed].astype(int)
        return self.sharing(terms[:QUERY_TERMS], used) or self.sharing(terms[QUERY_TERMS:], used)

    def sharing(self, terms: np.ndarray, used: np.ndarray) -> list[int]:
        if not len(terms):
            return []
        spans = [slice(self.ends[term - 1] if term else 0, self.ends[term]) for term in terms]
        scores = np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.count)
        scores[used] = 0
        top = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if self.count > NEIGHBOURS else np.arange(self.count)
        top = top[scores[top] > 0]
        return top[np.lexsort((top, -scores[top]))].tolist()


def reading_order(documents: list[np.ndarray], length: int, corpus: Corpus) -> Iterator[int]:
    """Every document once: seeds, each followed by the neighbours that fill its sequence."""
    index, used = Index(documents, corpus), np.zeros(len(documents), bool)
    seed, filled = 0, 0
    for first in range(len(documents)):
        if used[first]:
            continue
        seed, waiting = first, [first]
        while waiting:
            for document in waiting:
                used[document] = True
                yield document
                filled += len(documents[document])
                if filled >= length:  # the rest of this document starts the next sequence and is its seed
                    filled %= length
                    seed = document
                    break
            waiting = index.related(seed, used)


def sequence_lengths(total: int, length: int) -> Iterator[int]:
    """Full sequences, then shorter ones whose lengths are powers of two, which need no padding."""
    while total:
        size = length if total >= length else 1 << total.bit_length() - 1
        yield size
        total -= size


def pack_shard(documents: list[np.ndarray], length: int, corpus: Corpus) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset)."""
    order = reading_order(documents, length, corpus)
    document, start = next(order), 0
    for sequence, size in enumerate(sequence_lengths(sum(map(len, documents)), length)):
        offset = 0
        while offset < size:
            if start == len(documents[document]):
                document, start = next(order), 0
            piece = min(size - offset, len(documents[document]) - start)
            yield document, start, piece, sequence, offset
            start, offset = start + piece, offset + piece


def encoded(documents: DataFrame, path: str) -> DataFrame:
    """doc_id (text) and ids (little-endian unsigned 32-bit) of every document, stored."""

    @releasing_memory
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            found = (np.append(ids, np.uint32(END_OF_DOCUMENT)).tobytes() for ids in tokenizer.encode(batch["text"]))
            for start in range(0, len(batch), TEXTS):
                yield pd.DataFrame({"doc_id": batch["doc_id"][start:start + TEXTS], "ids": list(islice(found, TEXTS))})

    texts = documents.select(F.col("doc_id").cast("string"), text_or_empty().alias("text"))
    return stored(texts.mapInPandas(encode, "doc_id string, ids binary"), "tokens")


def arrays(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(ids, "<u4") for ids in batch["ids"]]


def corpus_statistics(tokens: DataFrame) -> Corpus:
    """Counted over all documents; no more than the vocabulary reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = np.concatenate([np.unique(ids) for ids in arrays(batch)])
            found = np.bincount(terms)
            held = np.flatnonzero(found)
            yield pd.DataFrame({"term": held, "documents": found[held]})

    found = tokens.select("ids").mapInPandas(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toPandas()
    documents, total = tokens.agg(F.count("*"), F.coalesce(F.sum(F.length("ids")), F.lit(0)) / 4).first()
    counts = np.zeros(int(found["term"].max()) + 1 if len(found) else 1)
    counts[found["term"]] = found["documents"]
    corpus = corpus_of(counts, documents, total)
    corpus.rarity[END_OF_DOCUMENT:END_OF_DOCUMENT + 1] = 0  # all documents have it, so it relates none
    return corpus


def beside_related(tokens: DataFrame, corpus: Corpus) -> DataFrame:
    """Documents sorted over all tasks by three of their strongest terms, those
    that come first in a fixed random order: the more strong terms two documents
    share, the likelier these are the same."""
    place = np.random.default_rng(0).permutation(len(corpus.rarity))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.full((len(batch), len(KEY)), -1)
            for row, ids in enumerate(arrays(batch)):
                terms, times = np.unique(ids, return_counts=True)
                if len(terms) > STRONGEST:
                    terms = terms[np.argpartition(-corpus.weights(terms, times, len(ids)), STRONGEST)[:STRONGEST]]
                first = np.sort(place[terms])[:len(KEY)]
                found[row, :len(first)] = first
            yield batch.assign(**dict(zip(KEY, found.T)))

    keyed = tokens.mapInPandas(keys, "doc_id string, ids binary, first long, second long, third long")
    order = [*KEY, "doc_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def pack(documents: DataFrame, vocabulary: str | None = None, length: int = LENGTH, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of the documents (doc_id, text): doc_id, start, length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    ``length`` is a power of two.  Every document ends with END_OF_DOCUMENT,
    so that null and empty texts have one token; repeated rows are packed
    repeatedly."""
    tokens = encoded(documents, vocabulary or default_vocabulary())
    corpus = corpus_statistics(tokens)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
        names, documents, total = [], [], 0
        for batch in batches:
            for name, ids in zip(batch["doc_id"], arrays(batch)):
                names.append(name)
                documents.append(ids)
                total += len(ids)
                if total >= shard_tokens:
                    yield names, documents
                    names, documents, total = [], [], 0
        if documents:
            yield names, documents

    @releasing_memory
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence_id = TaskContext.get().partitionId() << 40
        for names, documents in shards(batches):
            found = pd.DataFrame(pack_shard(documents, length, corpus), columns=["document", "start", "length", "sequence", "offset"])
            found["doc_id"] = [names[d] for d in found["document"]]
            found["ids"] = [documents[d][start:start + size].tobytes() for d, start, size in zip(found["document"], found["start"], found["length"])]
            found["doc_tokens"] = [len(documents[d]) for d in found["document"]]
            found["sequence_id"] = found["sequence"] + sequence_id
            sequence_id = int(found["sequence_id"].iloc[-1]) + 1
            yield found.drop(columns=["document", "sequence"])

    found = beside_related(tokens, corpus).select("doc_id", "ids").mapInPandas(
        pieces, "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return with_checksums(pack(table(spark, folder, "documents")))
