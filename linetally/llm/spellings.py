"""Spelling variants: words one letter apart, grouped under the form that is far more frequent.

Words that differ by one inserted, deleted or replaced letter have letters that, seen as a set of (letter, how manyth), differ by
two members at most. So of three classes of letters one is the same in both, and the signatures of a word enumerate the classes. As
many words share a few letters, a signature also holds the two thirds of the word that the difference leaves alone. Words
with an equal signature are joined and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table, settled

LEAST_LETTERS = 7
LEAST_COUNT = 2
MORE_FREQUENT = 10
CLASSES = 3
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

LETTERS = f"transform(sequence(0, {CLASSES - 1}), class -> array_join(array_sort(filter(split(word, ''), x -> ascii(x) % {CLASSES} = class)), ''))"
# For a partner of at least the same length, and for a shorter one, the shorter word's length decides where thirds end.
SHORTER = "explode(array(length(word), length(word) - 1))"
THIRDS = """array(
    left(word, 2 * size div 3),
    concat(left(word, size div 3), ' ', right(word, size - 2 * size div 3)),
    right(word, size - size div 3))"""
SIGNATURES = "explode(flatten(transform(thirds, (third, i) -> transform(letters, (some, class) -> xxhash64(size, i, third, class, some)))))"


def words_in(df: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``run``: the runs of at least ``least_letters`` Latin letters in each text, with A-Z as a-z; other columns stay."""
    runs = F.explode(F.regexp_extract_all(text_column, F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0)))
    return df.withColumn("run", runs).withColumn("run", F.translate("run", CAPITALS, SMALL))


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: every pair of distinct words that differ by exactly one letter, in both orders."""
    signed = words.select("word", F.expr(LETTERS).alias("letters"), F.expr(SHORTER).alias("size"))
    signed = signed.select("word", "size", "letters", F.expr(THIRDS).alias("thirds")).select("word", F.expr(SIGNATURES).alias("signature"))
    other = signed.select(F.col("word").alias("near"), "signature")
    pairs = signed.join(other, "signature").where("word < near AND levenshtein(word, near, 1) = 1").select("word", "near").distinct()
    return pairs.select(F.expr("inline(array(struct(word, near), struct(near AS word, word AS near)))"))


def variants(counts: DataFrame, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct words with their counts ``n``.

    The form is the most frequent near word (of equal ones the first in byte order) if it is ``more_frequent`` times as frequent, else NULL; the
    root is where following forms ends. NULL words are left out. Each form is so much more frequent than its word that chains are short.
    """
    words = settled(counts.where("word IS NOT NULL").select("word", "n"))
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The largest count and, in ascending order, the first word.
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("is_form", F.expr(f"coalesce(-best.less >= {more_frequent} * n, false)"))
    found = settled(found.select(
        "word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")))
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Doubles the length of every path, until no root has a form.
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = settled(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the words of all documents, of which one in 31 lost a letter, so that there are misspellings to find."""
    runs = words_in(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    runs = runs.withColumn("h", F.expr("crc32(concat(doc_id, ':', run))"))
    word = "if(h % 31 = 0, concat(left(run, int(h % length(run))), substr(run, int(h % length(run)) + 2)), run)"
    counts = runs.select(F.expr(word).alias("word")).where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return variants(counts.where(F.col("n") >= LEAST_COUNT))
