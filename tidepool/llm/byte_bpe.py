"""Byte-level BPE encoding and decoding with overlapping chunks.

A long text is cut into chunks that overlap.  Each chunk is split into
pre-tokens on its own; where the boundaries of two neighbours agree again in
the overlap, the text is cut for good.  The pieces are encoded one by one and
their ids concatenated, which gives the ids of the whole text without ever
splitting more than a chunk at a time.  Decoding concatenates raw bytes.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tidepool.llm.common import table, with_column

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
CHUNK, OVERLAP = 32_768, 256  # characters
#: Longer white space is taken out of the text first, since the library's search overflows on a million characters of it.
LONG = 100_000
LONG_SPACE = regex.compile(rf"\s{{{LONG},}}")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The encoder of a rank file (lines of base64 bytes and rank) and the bytes of each id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, {rank: token for token, rank in ranks.items()}


@lru_cache(maxsize=2)
def load_single_encoding(path: str) -> tiktoken.Encoding:
    """The encoder for texts that are one pre-token as a whole."""
    encoding, tokens = load_encoding(path)
    return tiktoken.Encoding(f"{encoding.name} whole", pat_str=r"[\s\S]+", mergeable_ranks={token: rank for rank, token in tokens.items()}, special_tokens={})


def pre_token_ends(text: str, start: int, stop: int) -> list[int]:
    """Ends of the pre-tokens of ``text[start:stop]``; the last one counts only at the end of the text."""
    ends = [match.end() for match in SPLIT.finditer(text, start, stop)]
    return ends if stop >= len(text) else ends[:-1]


def cut_points(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Positions, 0 and the text's length included, that are pre-token
    boundaries of the whole text, about ``chunk`` characters apart.  A cut
    never follows white space, whose split depends on what comes after it."""
    cuts, start = [0], 0
    ends = pre_token_ends(text, 0, chunk + overlap)
    while start + chunk < len(text):
        start += chunk
        following = pre_token_ends(text, start, start + chunk + overlap)
        reach = overlap
        while True:
            known = set(following)
            shared = next((end for end in ends[bisect_left(ends, start):]
                           if end in known and end > cuts[-1] and not text[end - 1].isspace()), None)
            if shared is not None or start + reach >= len(text):
                break
            reach *= 4  # no agreement yet: one pre-token runs through the whole overlap
            ends = pre_token_ends(text, cuts[-1], start + reach)
            following = pre_token_ends(text, start, max(start + chunk + overlap, start + reach))
        if shared is None:
            break
        cuts.append(shared)
        ends = following
        start = max(start, shared - shared % chunk)
    if cuts[-1] < len(text):
        cuts.append(len(text))
    return cuts


def encode_piece(text: str, path: str) -> list[int]:
    """White space before a word is a pre-token without its last character,
    which goes with the word; at the end of a text it is one as a whole."""
    encoding, ids, start = load_encoding(path)[0], [], 0
    if len(text) < LONG:
        return encoding.encode_ordinary(text)
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[start:space.start()]) + load_single_encoding(path).encode_ordinary(text[space.start():end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def encode_text(text: str, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    if len(text) <= chunk + overlap:
        return encode_piece(text, path)
    cuts = cut_points(text, chunk, overlap)
    ids: list[int] = []
    for start, stop in zip(cuts, cuts[1:]):
        ids += encode_piece(text[start:stop], path)
    return ids


def encode(documents: DataFrame, ranks: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``documents`` with the ``token_ids`` of their text; a null text counts as empty, which has no ids."""
    path = ranks or default_ranks()

    def ids(texts: pa.Array) -> pa.Array:
        found = [np.array(encode_text(text or "", path, chunk, overlap), np.int32) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))

    return with_column(documents, "text", "token_ids", ArrayType(IntegerType()), ids)


def decode(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``documents`` with the bytes, ``decoded``, that their token_ids stand for; null gives no bytes."""
    path = ranks or default_ranks()

    def raw(ids: pa.Array) -> pa.Array:
        _, tokens = load_encoding(path)
        return pa.array([b"".join(map(tokens.__getitem__, row or ())) for row in ids.to_pylist()], pa.binary())

    return with_column(documents, "token_ids", "decoded", BinaryType(), raw)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return per document
    the token count and digests of the ids and of the decoded bytes.

    A null or empty text has no tokens; repeated rows and texts each keep
    their row; other columns are ignored."""
    ids = encode(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "token_ids")
    return decode(ids).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
