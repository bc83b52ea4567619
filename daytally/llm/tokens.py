"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column

from daytally.llm.common import text_column

#: How text is split before merging: contractions, words, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece of the split reaches from a letter over a following space, so a text may be
#: cut there without changing its tokens.
SAFE_CUT = re.compile(r"[A-Za-z](?= )")
#: Characters after which long texts are cut at the next safe place.
STRETCH = 200_000


class BytePairCodec:
    """Encodes whole texts and decodes ids back to bytes.

    The rank file is read once where the codec is made and travels with it, so executors
    need no copy.  Special tokens are not recognised: their strings are ordinary text."""

    def __init__(self, rank_file: str, pattern: str = SPLIT):
        with open(rank_file, "rb") as file:
            self.ranks = file.read()
        self.pattern = pattern
        self._encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern, "_encoding": None}

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            pairs = (line.split() for line in self.ranks.splitlines() if line)
            self._encoding = tiktoken.Encoding(
                "byte_bpe", pat_str=self.pattern, special_tokens={},
                mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        return self._encoding

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text; texts beyond STRETCH are cut at safe places."""
        parts, start = [], 0
        while len(text) - start > STRETCH and (cut := SAFE_CUT.search(text, start + STRETCH)):
            parts.append(self.encoding.encode_ordinary(text[start:cut.end()]))
            start = cut.end()
        parts.append(self.encoding.encode_ordinary(text[start:]))
        return np.concatenate([np.asarray(p, np.uint32) for p in parts])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; they may cut a character in two."""
        return self.encoding.decode_bytes(ids.tolist())


def encode_text(text: Column, codec: BytePairCodec) -> Column:
    """Array of token ids; empty for a null or empty text."""
    return text_column(lambda texts: pd.Series([codec.encode(t).astype(np.int32) for t in texts], dtype=object),
                       "array<int>")(text)


def count_tokens(text: Column, codec: BytePairCodec) -> Column:
    """Number of token ids; none for a null or empty text."""
    return text_column(lambda texts: pd.Series([len(codec.encode(t)) for t in texts], dtype="int64"), "long")(text)


def token_digests(text: Column, codec: BytePairCodec) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 digests of the ids (little-endian unsigned 32
    bit) and of the bytes they decode to."""

    def run(texts: list[str]) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = codec.encode(text)
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return text_column(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
