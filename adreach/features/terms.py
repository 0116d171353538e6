"""Terms of a text as array columns: word n-grams and character n-grams in padded words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adreach.functions.parsing import let
from adreach.functions.text import WORD_CHAR, _col, split_words


def word_tokens(text: Column | str) -> Column:
    """Maximal runs of two or more word characters (Unicode letters, digits, underscore), in order."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(f"{WORD_CHAR}{{2,}}"), 0)


def word_ngrams(text: Column | str, n_max: int = 2, n_min: int = 1) -> Column:
    """Every run of ``n_min``..``n_max`` adjacent tokens joined by one space; case kept."""
    def grams(tokens: Column) -> Column:
        n_tok = F.size(tokens)

        def order(n: int) -> Column:
            if n == 1:
                return tokens
            starts = F.sequence(F.lit(1), n_tok - n + 1)
            return F.when(n_tok >= n, F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))).otherwise(
                F.array().cast("array<string>")
            )

        parts = [order(n) for n in range(n_min, n_max + 1)]
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    return let(word_tokens(text), grams)


def char_ngrams(text: Column | str, n_min: int = 3, n_max: int = 5) -> Column:
    """Character ``n_min``..``n_max``-grams inside each white-space word padded with one space
    on each side; a padded word of length ``L`` gives lengths ``n_min``..``min(n_max, L)``.

    A word that occurs often in a batch of rows is cut up once.
    """
    def cut(word: str) -> list[str]:
        padded = f" {word} "
        return [padded[i:i + n] for n in range(n_min, n_max + 1) for i in range(len(padded) - n + 1)]

    @F.arrow_udf("array<string>")
    def grams(words: pa.Array) -> pa.Array:
        coded = words.flatten().dictionary_encode()
        pieces = pa.array([cut(w) for w in coded.dictionary.to_pylist()], pa.list_(pa.string())).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False))])
        rows = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(ends[rows].astype(np.int32)), pieces.flatten())

    return grams(split_words(text))
