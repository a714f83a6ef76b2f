"""Words of a text and hashes of its rolling word k-grams, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(column: str = "text") -> Column:
    """Tells texts apart when rows share an id."""
    return F.xxhash64(text_of(column))


def words_of(text: Column, separators: str) -> Column:
    return F.filter(F.split(text, separators), lambda w: w != "")


def gram_hashes(words: Column, *sizes: int) -> Column:
    """For each size the array of ``hash`` values of all k-grams in order of their start; shorter texts have none."""
    def rolled(h: Column, k: int) -> Column:
        whole = F.greatest(F.size(h) - (k - 1), F.lit(0))
        return F.transform(F.slice(h, F.lit(1), whole),
                           lambda x, i: F.xxhash64(x, *(F.get(h, i + j) for j in range(1, k)), F.lit(k)))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.array(*(rolled(h, k) for k in sizes)))
