"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Permuting a letter's vector by its place and
multiplying the vectors of three letters in a row binds them into the vector of that
trigram; adding up a text's trigrams bundles them into its profile. The profiles of texts
in a known language add up to that language's prototype, and a text is given the language
whose prototype has the largest cosine with its own profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.samples import bounded_sample

DIMENSIONS = 512
# Letters beyond this many code points share vectors.
LETTERS = 8_192
# Texts of each language that its prototype is made of.
SAMPLE = 4_000
UNDETERMINED = "und"
_SEED = 1_009
_BLOCK = 512


def language_prototypes(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", draw: Column | None = None, sample: int = SAMPLE
) -> dict[str, np.ndarray]:
    """A prototype for each language, from about ``sample`` texts of it at most.

    Rows with a null text or language teach nothing. ``draw`` is a 64-bit hash that picks
    the texts, by default one of the text itself.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), (F.xxhash64(text_col) if draw is None else draw).alias("draw"))
    chosen = bounded_sample(known.where("text is not null and lang is not null"), "lang", F.col("draw"), sample)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                found = profiler.profile(text)
                if found is not None:
                    sums[lang] = sums.get(lang, 0) + found / np.linalg.norm(found)
        yield pd.DataFrame([(k, i, float(x)) for k, v in sums.items() for i, x in enumerate(v)], columns=["lang", "i", "x"])

    parts = chosen.select("text", "lang").mapInPandas(bundle, "lang string, i int, x double")
    # DIMENSIONS numbers for each language.
    found = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).collect()
    out = {lang: np.zeros(DIMENSIONS) for lang in sorted({r["lang"] for r in found})}
    for r in found:
        out[r["lang"]][r["i"]] = r["x"]
    return {k: v / np.linalg.norm(v) for k, v in out.items()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, the nearest language, and score, its cosine from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as are all texts if there
    is no prototype. Equal cosines go to the first language by name. Columns of ``docs``
    with these names are replaced; an empty table stays empty.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else np.empty((0, DIMENSIONS))

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            out = []
            for text in texts:
                found = profiler.profile(text) if names else None
                if found is None:
                    out.append((UNDETERMINED, 0.0))
                    continue
                cosines = matrix @ found / (np.linalg.norm(found) or 1.0)
                best = int(cosines.argmax())
                out.append((names[best], float(np.clip(cosines[best], 0.0, 1.0))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    judged = docs.select(*own, nearest(F.col(text_col)).alias("_nearest"))
    return judged.select(*own, F.col("_nearest.lang").alias("lang_pred"), F.col("_nearest.score").alias("score"))


class Profiler:
    """Profiles of texts; holds the letters' vectors, permuted for each place of a trigram."""

    def __init__(self):
        last = np.random.default_rng(_SEED).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * np.int8(2) - np.int8(1)
        self.places = np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last
        self.first_plane = np.array([chr(i).isalpha() for i in range(0x10000)])

    def profile(self, text: str | None) -> np.ndarray | None:
        """The bundled trigrams of a text's lower-case letters, words set apart by one gap; None without a letter."""
        if not text:
            return None
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        letters = np.where(self._is_letter(codes), codes % (LETTERS - 1) + 1, 0).astype(np.int64)
        if not letters.any():
            return None
        letters = np.concatenate([[0], letters, [0]])
        letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
        grams, counts = np.unique((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], return_counts=True)
        first, second, third = self.places
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(grams), _BLOCK):
            g, n = grams[i : i + _BLOCK], counts[i : i + _BLOCK].astype(np.float32)
            bound = first[g // LETTERS**2] * second[g // LETTERS % LETTERS] * third[g % LETTERS]
            total += n @ bound.astype(np.float32)
        return total.astype(np.float64)

    def _is_letter(self, codes: np.ndarray) -> np.ndarray:
        out = self.first_plane[np.minimum(codes, 0xFFFF)]
        beyond = np.flatnonzero(codes > 0xFFFF)
        out[beyond] = [chr(c).isalpha() for c in codes[beyond]]
        return out
