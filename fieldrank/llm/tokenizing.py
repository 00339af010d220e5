"""Encode texts with a byte-level BPE vocabulary given as a rank file.

Most words of a corpus repeat, so every worker keeps the token ids of the words it
has met. A single space between two visible characters always starts a new token,
which makes the joined ids of a text's pieces equal to the ids of the whole text;
a text with any other use of spaces is encoded as a whole.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers; further new words are encoded each time.
CACHED_WORDS = 400_000


class UnusualSpace(Exception):
    """A piece that starts or ends with white space, or is empty."""


class _Words(dict):
    """The token ids, as 16-bit bytes, of words that follow a space."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnusualSpace
        ids = array("H", self.encode(" " + word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Turns texts into 16-bit token ids; vocabularies of up to 65,536 tokens fit."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.end = max(ranks.values()) + 1  #: the free id that separates documents
        if self.end >= 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        self.plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = _Words(self.plain)

    def encode(self, text: str | None) -> bytes:
        """Little-endian 16-bit ids of a text; none for a null text."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            if not rest or not first or first[-1].isspace():
                raise UnusualSpace
            return array("H", self.plain(first)).tobytes() + b"".join(map(self.words.__getitem__, rest))
        except UnusualSpace:
            return array("H", self.plain(text)).tobytes()


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(rank_file)


def shared_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A rank file's bytes (about 1 MB) for all executors; the folder TOKENIZER_DIR holds the default one."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
