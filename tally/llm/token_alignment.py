"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes at places of their own. Between two places where both cut
lies a *group* of tokens of either side, and two tokens whose bytes overlap are *linked*. How
many documents hold each linked pair of ids tells which tokens correspond, as is needed to
move embeddings or to distil between models with different vocabularies.

Most groups are one token on either side with the same bytes. A map from each id of the first
vocabulary to the id with the same bytes in the second is made beforehand. Links that follow
it are counted in vectors as long as the vocabulary, one for each task; only the others are
shuffled as pairs.

1. :func:`align_tokens` encodes and aligns each text. Its rows can be saved without the long
   ``groups`` where these aren't needed.
2. :func:`link_counts` counts pairs over all documents.
3. :func:`score_links` says how well the links of each document agree with those counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.byte_bpe import Encoder, read_ranks
from tally.session import save_and_reread

# Characters of text that are aligned at once.
SLICE = 250_000
_ALIGNMENT = (
    "struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,"
    "same:array<struct<a:int,times:int>>,links:array<struct<a:int,b:int,times:int>>>"
)
_ROW, _SAME, _OTHERS = "_link_row", "_link_same", "_link_others"
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups", "same", "links")


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the aligned tokens of each whole text.

    ``byte_bpe`` is the path of a byte-level BPE vocabulary (side a) and ``pieces`` that of a
    SentencePiece model that puts a space before the text (side b); side a gets one, too.

    New columns, which replace those of the same names: ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (linked occurrences), ``groups`` (the ids of side a and side b, as in
    ``5,6|9;7|4``), ``same`` (linked ids with the same bytes, and how often) and ``links`` (all
    other linked pairs, and how often). A text that is null, empty or not kept byte for byte by
    both tokenizers has no tokens. Rows may repeat, and an empty table stays empty.
    """
    ranks = read_ranks(byte_bpe)
    with open(pieces, "rb") as file:
        model = file.read()

    @F.arrow_udf(_ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            yield from map(aligner.align, _slices(batch.to_pylist()))

    own = [c for c in docs.columns if c not in COLUMNS]
    aligned = docs.select(*own, align(F.coalesce(F.col(text_col), F.lit(""))).alias("links"))
    return aligned.select(*own, *[F.col("links")[c].alias(c) for c in COLUMNS])


def link_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many documents hold each linked pair: of ids with the same bytes (a, n), and of others (a, b, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column(0).flatten().field("a").to_numpy(), minlength=len(held))
            found[: len(held)] += held
            held = found
        ids = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(held[ids])], ["a", "n"])

    same = aligned.select("same").mapInArrow(count, "a int, n long").groupBy("a").agg(F.sum("n").alias("n"))
    others = aligned.select(F.explode("links").alias("x")).groupBy("x.a", "x.b").agg(F.count(F.lit(1)).alias("n"))
    return same, others


def score_links(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align_tokens` with ``n_best`` and ``count_sum`` instead of ``same`` and ``links``.

    A pair's count is the number of rows that hold it. ``n_best`` is how many of a row's links
    have the highest count of all pairs with the same first id, and ``count_sum`` adds up the
    counts of its links. The rows are saved once, with all their columns.
    """
    own = [c for c in aligned.columns if c not in ("same", "links", "n_best", "count_sum")]
    rows = save_and_reread(aligned.select(*own, "same", "links", F.monotonically_increasing_id().alias(_ROW)), "aligned")
    same, others = link_counts(rows)
    others = save_and_reread(others, "link-counts")
    highest = others.groupBy("a").agg(F.max("n").alias("most"))
    known = same.join(highest, "a", "full").select("a", F.coalesce("n", F.lit(0)).alias("n"), F.greatest("n", "most").alias("most"))
    known = save_and_reread(known, "id-counts")
    # One row for each id of the first vocabulary at most.
    vectors = known.toPandas()
    counts, most = np.zeros((2, int(vectors["a"].max()) + 1 if len(vectors) else 1), np.int64)
    counts[vectors["a"]], most[vectors["a"]] = vectors["n"], vectors["most"]

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            a, times = (batch.flatten().field(k).to_numpy() for k in ("a", "times"))
            ends = np.concatenate([[0], batch.value_lengths().to_numpy().cumsum()])
            sums = [np.concatenate([[0], x.cumsum()])[ends] for x in (times * (counts[a] == most[a]), times * counts[a])]
            yield pa.StructArray.from_arrays([pa.array(np.diff(x)) for x in sums], ["n_best", "count_sum"])

    judged = others.join(known.select("a", "most"), "a").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    pairs = rows.select(_ROW, F.explode("links").alias("x")).select(_ROW, "x.*").join(judged, ["a", "b"])
    found = pairs.groupBy(_ROW).agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    found = found.select(F.col(_ROW), F.struct("n_best", "count_sum").alias(_OTHERS))
    joined = rows.withColumn(_SAME, score("same")).join(found, _ROW, "left")
    total = lambda name: (F.col(_SAME)[name] + F.coalesce(F.col(_OTHERS)[name], F.lit(0))).alias(name)
    return joined.select(*own, total("n_best"), total("count_sum"))


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about SLICE characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE:
            yield part
            part, size = [], 0
    yield part


class Aligner:
    """Encodes texts on both sides and aligns their tokens.

    The tokens of several texts stand one after the other. As both sides have the same bytes,
    the texts' ends agree, and all can be aligned at once.
    """

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.encoder = Encoder(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.vocab_size())]
        self.sizes = [np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b)]
        self.digits = _digits(max(map(len, self.sizes)))
        whole = {x: i for i, x in enumerate(self.bytes_b) if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))}
        self.same = np.array([whole.get(x, -1) for x in self.bytes_a], np.int64)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    def _encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        none = np.empty(0, np.int64)
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1), strict=True):
            data = b" " + text.encode()
            # A byte-level vocabulary has a token for every byte, so side a keeps all of them.
            kept = text and b"".join(map(self.bytes_b.__getitem__, b)) == data
            yield (self.encoder.encode(" " + text), np.array(b, np.int64)) if kept else (none, none)

    def align(self, texts: list[str]) -> pa.StructArray:
        """The alignment of each text, as a row with the columns of :func:`align_tokens`."""
        encoded = list(self._encode(texts))
        n_a, n_b = (np.array([len(x[side]) for x in encoded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.empty(0, np.int64), *[x[side] for x in encoded]]) for side in (0, 1))
        sizes_a, sizes_b = self.sizes[0][a], self.sizes[1][b]
        text_ends = np.concatenate([[0], sizes_a.cumsum()])[n_a.cumsum()]
        # Which side's tokens end before each byte.
        ending = np.zeros((2, int(text_ends[-1]) + 1 if len(texts) else 1), bool)
        ending[0, sizes_a.cumsum()] = ending[1, sizes_b.cumsum()] = True
        # Between two neighboring ends, of whichever side, one token of each side overlaps: a link.
        ends = np.flatnonzero(ending[0] | ending[1])
        in_a, in_b = ending[:, ends]
        both = in_a & in_b
        at_a, at_b, group = (x.cumsum() - x for x in (in_a, in_b, both))
        text = np.searchsorted(text_ends, ends)
        per_text = lambda x: np.bincount(x, minlength=len(texts))

        link_a, link_b = a[at_a], b[at_b]
        width_a, width_b = map(len, self.sizes)
        pairs, times = np.unique((text * width_a + link_a) * width_b + link_b, return_counts=True)
        pair_text, pair_a, pair_b = pairs // (width_a * width_b), pairs // width_b % width_a, pairs % width_b
        same = self.same[pair_a] == pair_b

        def listed(chosen: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
            rows = pa.StructArray.from_arrays([pa.array(x[chosen].astype(np.int32)) for x in columns.values()], list(columns))
            return pa.ListArray.from_arrays(_starts(per_text(pair_text[chosen])), rows)

        columns = {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(per_text(text[both])),
            "n_links": pa.array(per_text(text)),
            "groups": self._written_groups((a, b), (group[in_a], group[in_b]), (both[in_a], both[in_b]), n_a, n_b),
            "same": listed(same, a=pair_a, times=times),
            "links": listed(~same, a=pair_a, b=pair_b, times=times),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


    def _written_groups(self, ids: tuple, groups: tuple, last: tuple, n_a: np.ndarray, n_b: np.ndarray) -> pa.StringArray:
        """The groups of each text, as in ``5,6|9;7|4``, from the tokens' groups and whether they are the last there.

        Ids become rows of digits and a separator, which are put in order and joined without
        the places left empty.
        """
        held = [np.bincount(g, minlength=int(last[0].sum())) for g in groups]
        before = [h.cumsum() - h for h in held]
        # Behind the tokens of its own side come those of the other side's earlier groups; b follows a.
        places = np.arange(len(ids[0])) + before[1][groups[0]], np.arange(len(ids[1])) + (before[0] + held[0])[groups[1]]
        written = np.empty((len(ids[0]) + len(ids[1]), self.digits.shape[1] + 1), np.uint8)
        for own, place, is_last, separator in zip(ids, places, last, b"|;", strict=True):
            written[place, :-1] = self.digits[own]
            written[place, -1] = np.where(is_last, separator, ord(","))
        upto = (n_a + n_b).cumsum()
        written[upto[n_a > 0] - 1, -1] = 0
        sizes = np.concatenate([[0], np.count_nonzero(written, axis=1).cumsum()])
        starts = sizes[np.concatenate([[0], upto])].astype(np.int32)
        return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(starts), pa.py_buffer(written[written > 0]))


def _starts(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], lengths.cumsum()]).astype(np.int32))


def _digits(count: int) -> np.ndarray:
    """The decimal digits of each number below ``count`` as ASCII, with zero bytes in front."""
    texts = [str(i).encode() for i in range(count)]
    width = len(texts[-1])
    return np.frombuffer(b"".join(x.rjust(width, b"\0") for x in texts), np.uint8).reshape(count, width)
