"""Byte-level BPE encoding and decoding with a local vocabulary file.

Texts are encoded as the tiktoken library does, without special tokens: a pattern splits the
text into pieces, and the bytes of each piece are merged by rank. The pattern cannot match
very long runs of white space, and long texts would be matched whole. So they are cut first,
only where a piece ends in any case: where white space begins. A long run of white space is
merged as the one piece that it is.

The vocabulary is read once where the job starts, and travels to the tasks with the column
function. Its size is fixed by the tokenizer.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabularies' training text was split: English endings, letters, numbers, marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a text that are matched at once, and the white space that counts as a long run.
CHUNK = 100_000
LONG_RUN = 1_000
# White space as the split pattern has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{{LONG_RUN},}}")
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary: a ``.tiktoken`` rank file, or the JSON file of a byte-level BPE.

    In both, ids follow the order of merges. Special tokens are left out.
    """
    with open(path, "rb") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        found = json.load(file)
    special = {x["id"] for x in found.get("added_tokens", ()) if x["special"]}
    byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in found["model"]["vocab"].items() if i not in special}


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a JSON vocabulary.

    Visible Latin-1 characters stand for themselves, the others for letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``.

    Null and empty texts have no ids. The strings of special tokens are ordinary text. Rows
    may repeat, an empty table stays empty, and a column named ``ids_col`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for batch in batches:
            found = [encoder.encode(text.as_py()) for text in batch]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    return docs.withColumn(ids_col, encode(F.coalesce(F.col(text_col), F.lit(""))))


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids of each row stand for in ``bytes_col``.

    They are bytes, not text, as ids may end within a character. No ids give no bytes, a null
    list null, and ids that the vocabulary lacks add nothing.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = TokenBytes((i, data) for data, i in ranks.items())
        for batch in batches:
            # The ids of all rows one after the other, where -1 stands for a missing one.
            ids = batch.flatten().fill_null(-1).to_numpy()
            ends = np.cumsum([0, *batch.value_lengths().fill_null(0).to_pylist()]).tolist()
            found = [b"".join(map(token.__getitem__, ids[i:j].tolist())) for i, j in pairwise(ends)]
            yield pa.array(found, pa.binary(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return docs.withColumn(bytes_col, decode(ids_col))


class TokenBytes(dict):
    """The bytes of each id; none for an id that the vocabulary lacks."""

    def __missing__(self, i: int) -> bytes:
        return b""


class Encoder:
    """A tiktoken encoding that takes texts of any length and kind."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        if len(text) <= LONG_RUN:
            return self._matched(text)
        found, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            found += self._chunks(text, start, run.start())
            # The last of the white space belongs to what follows.
            start = run.end() if run.end() == len(text) else run.end() - 1
            found.append(np.array(self.encoding._encode_single_piece(text[run.start() : start]), np.int32))
        found += self._chunks(text, start, len(text))
        return np.concatenate(found)

    def _chunks(self, text: str, start: int, end: int) -> Iterator[np.ndarray]:
        while end - start > CHUNK:
            cut = _BOUNDARY.search(text, start + CHUNK, end)
            if not cut:
                break
            yield self._matched(text[start : cut.start()])
            start = cut.start()
        yield self._matched(text[start:end])

    def _matched(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.int32)
