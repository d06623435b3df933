"""Document fingerprints from common words and the content words that follow them.

Each common word (anchor) starts a chain with the next content words. Boilerplate such as menus and
lists has few anchors, so the set of a text's chains speaks for its prose. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN = 2
REACH = 6
LEAST_LIKENESS = 0.1
# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to a in is that it for was on with be by as this are at from "
    "der die und den von zu das mit sich auf für ist nicht im ein eine "
    "de la le et les des en un du une que pour est qui dans par sur "
    "el y los se del las por no con su para al lo como"
).split()


def chains(text: Column, length: int = CHAIN, reach: int = REACH) -> Column:
    """The text's distinct chains as sorted 32-bit numbers.

    A chain is an anchor and up to ``length`` content words among the ``reach`` words after it. Where
    the ``reach`` words before hold no anchor, as in lists, one in four content words (by a hash) serves as one. A
    text in which nothing starts a chain has one of all its words; one without words, or NULL, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def chained(found: Column) -> Column:
        def common(word: Column) -> Column:
            return word.isin(ANCHORS)

        def starts(word: Column, at: Column) -> Column:
            before = F.slice(found, F.greatest(at - reach + 1, F.lit(1)), F.lit(reach))
            return common(word) | ((F.xxhash64(word) % 4 == 0) & ~F.exists(before, common))

        def chain(word: Column, at: Column) -> Column:
            after = F.filter(F.slice(found, at + 2, reach), lambda near: ~common(near))
            return F.when(starts(word, at), F.xxhash64(word, F.slice(after, 1, length)))

        codes = F.filter(F.transform(found, chain), lambda code: code.isNotNull())
        codes = F.transform(F.array(codes), lambda some: F.when((F.size(some) > 0) | (F.size(found) == 0), some).otherwise(
            F.array(F.xxhash64(found))))[0]
        return F.array_sort(F.array_distinct(F.transform(codes, lambda code: code.bitwiseAND(F.lit(0xFFFFFFFF)))))

    return F.transform(F.array(words), chained)[0]


def fingerprint(codes: Column) -> Column:
    """Chains as a string of eight hexadecimal digits each; equal for equal sets."""
    return F.array_join(F.transform(codes, lambda code: F.lpad(F.lower(F.hex(code)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two chain sets, 1 for two empty ones.

    Sets fall into partitions by their size, each reaching up to 1 / ``least`` times the size at which it begins. Sets
    of partitions that aren't neighbours can't be similar and are not compared, nor are neighbours
    whose sizes alone keep them below ``least``; these pairs have likeness 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))

    def partition(size: Column) -> Column:
        return F.floor(F.log(1 / least, size))

    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0).when(small == 0, 0.0)
        .when((partition(large) - partition(small) > 1) | (small < least * large), 0.0)
        .otherwise(shared / (small + large - shared))
    )


def compared(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Adds ``fingerprint`` of a text column, and for each of ``others``, named prefix: text column, its
    ``<prefix>_fingerprint`` and its likeness ``near_<prefix>`` to the first.

    NULL reads as an empty text. Rows are compared one by one, so repeated rows give equal results; the text columns go.
    """
    codes = {"": chains(F.col(text)), **{f"{name}_": chains(F.col(column)) for name, column in others.items()}}
    kept = [c for c in df.columns if c not in {text, *others.values()}]
    sets = df.select(*kept, *(codes[name].alias(f"{name}codes") for name in codes))
    return sets.select(
        *kept, *(fingerprint(F.col(f"{name}codes")).alias(f"{name}fingerprint") for name in codes),
        *(likeness(F.col("codes"), F.col(f"{name}_codes")).alias(f"near_{name}") for name in others))
