"""Removes passages that repeat earlier text, wherever in a line they begin or end.

A passage repeats if ``LEAST_WORDS`` words in a row occur earlier; blanks and line breaks between
them don't matter. Comparing every window of so many words would move all of the text's positions, so
winnowing comes first: of every few positions in a row the one whose word has the smallest hash is
marked, and equal windows have equal marks. A mark carries one hash of its own words and one of all words that
a window around it can hold. Where the latter occurred before, all windows around the mark repeat. Single
windows are hashed and compared only around marks whose surroundings are new but whose own words are not, which is where
repeated runs begin and end. So every repeated window is found.

Everything is DataFrame functions; beyond the text itself only hashes and positions move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table
from linetally.operators.joins import broadcast_if_small
from linetally.session import scratch_path

LEAST_WORDS = 50

BLANKS = r" \t\r\n\u000B\u000C"
# The text with spaces for all blanks, and its words; most texts have no blanks in a row, so that none need leaving out.
SPACED = r'''if(contains(text, '\t') OR contains(text, '\r') OR contains(text, '\u000B') OR contains(text, '\u000C'),
    translate(text, '\t\r\n\u000B\u000C', '     '), replace(text, '\n', ' '))'''
WORDS = "if(contains(spaced, '  ') OR startswith(spaced, ' ') OR endswith(spaced, ' '), array_remove(split(spaced, ' '), ''), split(spaced, ' '))"
HASHES = f"transform({WORDS}, w -> xxhash64(w))"
# Positions of the words with low hashes, one in six, and all positions between where more than {span} in a row hold none.
LOW = "filter(if(size(hashes) < {least}, array(), sequence(0, size(hashes) - {words})), k -> get(hashes, k) < -6148914691236517205L)"
GAPS = "filter(arrays_zip(array_prepend(low, -1), array_append(low, size(hashes) - {words} + 1)), x -> x.`1` - x.`0` > {span})"
FILLED = "if(size(gaps) = 0, low, sort_array(concat(low, flatten(transform(gaps, x -> sequence(x.`0` + 1, x.`1` - 1))))))"
# Low words first; then upper half of the hash of three words, so that a common word doesn't always win; then position; as one number.
RANKED = """transform(low, k -> (xxhash64({three}) & 9223372032559808512L) | k
    | if(get(hashes, k) < -6148914691236517205L, -9223372036854775807L - 1, 0L))"""
PLACE = "({} & 4294967295L)"
# Words that are the smallest of no {span} positions in a row aren't marked: smaller ones, or the text's ends, are near on both sides.
NEIGHBOURS = 10  # more would drop few
BEFORE, AFTER = ("CASE " + " ".join(f"WHEN get(low, at {sign} {n}) < x THEN get(low, at {sign} {n})" for n in range(1, NEIGHBOURS + 1)) + " END"
                 for sign in "-+")
SMALLEST = f"coalesce({PLACE.format(AFTER)}, size(hashes) - {{words}} + 1) - coalesce({PLACE.format(BEFORE)}, -1) > {{span}}"
# Deep within a run of one word all marks have equal surroundings. One in {span} is enough there to reach every window.
WITHIN = """k % {span} != 0 AND k > {span} AND k + {least} < size(hashes) AND get(hashes, k) = get(hashes, k + 1)
    AND slice(hashes, k - {span}, {least} + {span} + 1) = slice(hashes, k - {span} + 1, {least} + {span} + 1)"""
# Words from a mark on, or from a window's start on.
CODE = "xxhash64(slice(hashes, k + 1, {words}))"
# First and last start of the windows around a mark, and all words that these windows hold.
FIRST, LAST = "greatest(k - {span} + 1, 0)", "least(k, size(hashes) - {least})"
AROUND = f"xxhash64(slice(hashes, {FIRST} + 1, {LAST} + {{least}} - {FIRST}), k - {FIRST})"
# Pieces of a text, each a word and the blanks after it; blanks before the first word are a piece too, and lead is 1.
PIECES = rf"split(text, '(?<=[{BLANKS}])(?=[^{BLANKS}])')"
LEAD = rf"int(text RLIKE '^[{BLANKS}]')"
# Text between the removed passages. A line keeps the words around a passage; a line left without words goes.
KEPT = rf"""concat(
    array_join(transform(transform(passages, (x, i) -> struct(
            array_join(slice(pieces, if(i = 0, 1, lead + get(passages, i - 1).end + 1), x.first - if(i = 0, -lead, get(passages, i - 1).end)), '') AS before,
            slice(pieces, lead + x.first + 1, x.end - x.first) AS gone,
            lead + x.end = size(pieces) AS ends)),
        x -> CASE
            WHEN x.ends THEN concat(trim(TRAILING '{BLANKS}' FROM x.before), regexp_extract(element_at(x.gone, -1), '[{BLANKS}]*\\z', 0))
            WHEN trim(TRAILING ' \t\r\u000B\u000C' FROM x.before) RLIKE '(^|\n)\\z' OR NOT exists(x.gone, w -> contains(w, '\n')) THEN x.before
            ELSE concat(trim(TRAILING '{BLANKS}' FROM x.before), '\n') END), ''),
    array_join(slice(pieces, lead + element_at(passages, -1).end + 1, size(pieces)), ''))"""


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, as Parquet since they are many and narrow.

    Joins sort and merge them: their files can be small enough for a broadcast where the rows are not.
    """
    folder = scratch_path(df.sparkSession, "passages")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def repeated_passages(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages to remove: ``id`` and ``passages``, in order, each from word ``first`` up to before word ``end``.

    They hold exactly the words of all windows of ``least_words`` words that occur earlier, which means
    in a text with a smaller id or further up in the same one. So the first copy of a passage always stays.
    """
    span = max(least_words * 7 // 10, 1)  # positions of which one is marked
    sizes = {"least": least_words, "span": span, "words": least_words - span + 1,
             "three": ", ".join(f"get(hashes, k + {n})" for n in range(min(least_words - span + 1, 3)))}
    texts = df.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def hashed(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select("id", *columns, F.expr(SPACED).alias("spaced")).select("id", *columns, F.expr(HASHES).alias("hashes"))

    marks = hashed(texts).select("id", "hashes", F.expr(LOW.format(**sizes)).alias("low"))
    marks = marks.select("*", F.expr(GAPS.format(**sizes)).alias("gaps"))
    for step in (FILLED, RANKED):
        marks = marks.select("id", "hashes", F.expr(step.format(**sizes)).alias("low"))
    # From here on each word is a row, for which Spark compiles the expressions; inside filter() and transform() it interprets them.
    marks = marks.select("id", "hashes", "low", F.posexplode_outer("low").alias("at", "x")).where("x IS NOT NULL").where(SMALLEST.format(**sizes))
    marks = marks.select("id", "hashes", F.expr(f"int({PLACE.format('x')})").alias("k")).where(f"NOT ({WITHIN})".format(**sizes))
    marks = stored(marks.selectExpr(
        "id", "k", *(f"{what} AS {name}".format(**sizes) for what, name in ((LAST, "last"), (CODE, "code"), (AROUND, "around")))))
    # Aggregates are stored before they are joined, so that Spark can split the rows of a frequent passage.
    codes = marks.groupBy("code").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied"))
    codes = stored(codes.where("n > 1").select("code", "varied"))
    marks = stored(marks.join(codes.hint("merge"), "code"))
    groups = stored(marks.groupBy("code", "around", "varied").agg(F.min(F.struct("id", "k")).alias("first"), F.count("*").alias("n")))
    again = marks.join(groups.where("n > 1").select("code", "around", "first").hint("merge"), ["code", "around"]).where("struct(id, k) > first")
    again = again.select("id", F.expr(FIRST.format(**sizes)).alias("k"), "last")

    # Surroundings that are new: their windows are compared one by one.
    new = stored(groups.where("varied").groupBy("first.id").agg(F.sort_array(F.collect_set("first.k")).alias("marks")))
    starts = f"array_distinct(flatten(transform(marks, k -> sequence({FIRST}, {LAST}))))".format(**sizes)
    windows = hashed(texts.join(broadcast_if_small(new, new.count()), "id"), "marks").select("id", "hashes", F.explode_outer(F.expr(starts)).alias("k"))
    windows = stored(windows.where("k IS NOT NULL").selectExpr("id", "k", f"{CODE} AS code".format(words=least_words)))
    firsts = stored(windows.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("code", "first"))
    copies = stored(windows.join(firsts.hint("merge"), "code"))
    # The text with the first copy may hold others further on.
    own = copies.where("id = first").groupBy("code").agg(F.min("k").alias("start"), F.max("k").alias("end")).where("start < end")
    later = copies.where("id = first").join(stored(own).hint("merge"), "code").where("k > start").select("id", "k")
    later = later.union(copies.where("id > first").select("id", "k")).select("id", "k", F.col("k").alias("last"))

    edges = (
        f"zip_with(filter(starts, (x, k) -> k = 0 OR x - get(starts, k - 1) > {least_words}),"
        f" filter(starts, (x, k) -> k = size(starts) - 1 OR get(starts, k + 1) - x > {least_words}),"
        f" (first, last) -> struct(first, last + {least_words} AS end))")
    repeated = later.union(again).groupBy("id").agg(F.collect_set(F.struct("k", "last")).alias("runs"))
    return repeated.select("id", F.expr("array_sort(array_distinct(flatten(transform(runs, x -> sequence(x.k, x.last)))))").alias("starts")).select(
        "id", F.expr(edges).alias("passages"))


def without_repeated_lines(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: int) -> DataFrame:
    """The rows with their text rid of repeated passages, and ``n_removed``, the number of words removed.

    All columns stay; an earlier column ``n_removed`` is replaced. NULL and empty texts and rows without an id are
    left alone. Rows that share an id must be equal and are treated alike. A very long text is one row throughout.
    """
    found = stored(repeated_passages(df, id_column, text_column, **limits).withColumnRenamed("id", "found_id"))
    rows = df.select(F.struct("*").alias("row"))
    joined = rows.join(broadcast_if_small(found, found.count()), F.col(f"row.{id_column}") == F.col("found_id"), "left").select(
        "row", "passages", F.col(f"row.{text_column}").alias("text"))
    cut = joined.select("*", F.expr(f"if(passages IS NULL, NULL, {PIECES})").alias("pieces"), F.expr(f"if(passages IS NULL, NULL, {LEAD})").alias("lead"))
    text = F.expr(f"if(passages IS NULL, text, {KEPT})")
    columns = [(text if c == text_column else F.col("row").getField(c)).alias(c) for c in df.columns if c != "n_removed"]
    removed = F.expr("coalesce(aggregate(passages, 0L, (n, x) -> n + x.end - x.first), 0L)")
    return cut.select(*columns, removed.alias("n_removed"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that occur earlier."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents)
