"""Approximate text join: pairs of texts a few edits apart, without comparing all of them.

If two texts are at most ``k`` edits apart and one is cut into ``k + 1`` pieces, one piece is untouched and
stands in the other text, moved by no more than the edits before and after it allow. So an equality
join on pieces finds every pair, and the edit distance decides. Pieces are many rows per text, so only
crowded keys are cut into pieces; where few texts share a key, they are compared directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Right texts of one key that each left text of that key is compared with, at most.
CROWDED = 1000


def _piece(length: Column, i: int, n: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of ``n`` of a text."""
    start, end = (F.floor(length * j / n).cast("int") for j in (i, i + 1))
    return start, end - start


def near_texts(left: DataFrame, right: DataFrame, a: str, b: str, by: Sequence[str], max_edits: int = 2) -> DataFrame:
    """Pairs of ``left.a`` and ``right.b`` with equal ``by`` that are 1 to ``max_edits`` inserted, deleted or
    replaced characters apart, with their number as ``edits``.

    Rows of both sides should be distinct. Null texts and null keys match nothing.
    """
    by = list(by)
    crowded = right.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED).select(*by)
    few, many = ([t.join(crowded, by, how) for t in (left, right)] for how in ("left_anti", "left_semi"))
    pairs = few[0].where(F.length(a) > 0).join(few[1], by).select(*by, a, b)
    edits = F.levenshtein(a, b, max_edits)
    return (pairs.unionByName(_pairs_by_pieces(*many, a, b, by, max_edits)).select(*by, a, b, edits.alias("edits"))
            .where("edits > 0").distinct())


def _pairs_by_pieces(left: DataFrame, right: DataFrame, a: str, b: str, by: list[str], max_edits: int) -> DataFrame:
    """Pairs that share a piece, which all pairs with up to ``max_edits`` edits do; some come repeatedly.

    A right text gives about ``(max_edits + 1) ** 2`` times two rows, whatever the number of its partners.
    """
    n = max_edits + 1
    text = F.col(a)
    pieces = F.array(*[F.struct(F.lit(i).alias("i"), F.length(text).alias("size"),
                                F.substring(text, start + 1, size).alias("piece"))
                       for i in range(n) for start, size in [_piece(F.length(text), i, n)]])
    cut = left.select(*by, a, F.inline(pieces))

    text, places = F.col(b), []
    for longer in range(-max_edits, max_edits + 1):  # how many more characters the right text has
        size = F.length(text) - longer
        for i in range(n):
            start, width = _piece(size, i, n)
            for moved in range(max(-i, longer - (max_edits - i)), min(i, longer + max_edits - i) + 1):
                at = start + moved
                inside = (size > 0) & (at >= 0) & (at + width <= F.length(text))
                places.append(F.when(inside, F.struct(F.lit(i).alias("i"), size.alias("size"),
                                                      F.substring(text, at + 1, width).alias("piece"))))
    found = right.select(*by, b, F.explode(F.array_compact(F.array(*places))).alias("p")).select(*by, b, "p.*")
    return cut.join(found, [*by, "i", "size", "piece"]).select(*by, a, b)
