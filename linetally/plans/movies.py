"""Movie catalogue questions over ``movieId,title,genres[,...]`` lines.

Title is field 1 and genres field 2; a quoted title with a comma shifts them,
as there is no quote handling. Substring tests are case-sensitive and
unanchored. A line with fewer than three fields has no genres; the strict
report fails on it and the lenient report quarantines it.

The combined report tags every line with five independent rules in one scan
(the rules of ``tag_rows``; a malformed line gets one NULL tag instead),
counts tags per key in one shuffle, and derives details, footers and the
malformed count from those counts:

* ``title : genres`` if genres contains ``Comedy``;
* ``Documentry`` (spelt so) if genres contains ``Documentary`` and the title ``1995``;
* the title if it contains ``Gold``;
* ``Drama_Romance`` if genres contains ``Drama|Romance`` (pipe included);
* ``Missing`` if genres is empty.

Details leave out keys containing all of ``Documentary``, ``Missing`` and
``Drama_Romance``. Each footer is the count of the byte-greatest key, hidden
ones included, containing its term, so a title such as ``The Missing Gold``
takes over the missing-genres footer and the documentary footer never reads
the ``Documentry`` tally. That is the report's defined output; the true
tallies are ``movie_tally_summary``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import field, has_fields
from linetally.operators.aggregates import count_by_key, count_where, last_matching, last_matching_value
from linetally.operators.quarantine import quarantine
from linetally.operators.reports import append_summary, details, numbered_report, summary_rows
from linetally.operators.transforms import (
    composite_key,
    contains_all,
    exclude_contains_all,
    extract_fields,
    filter_contains,
    filter_empty,
    tag_rows,
)
from linetally.plans.sql import fields_cte
from linetally.sources.landed import input_lines, line_values, read_landed

TABLE = "movie_lines"

MIN_FIELDS = 3
FIELDS = {"title": 1, "genres": 2}
TOO_FEW_FIELDS = "too_few_fields"

# Tag keys and the texts the rules look for, verbatim.
DOCUMENTARY_TAG = "Documentry"
DRAMA_ROMANCE_TAG = "Drama_Romance"
MISSING_TAG = "Missing"
KEY_SEPARATOR = " : "

# Footer labels in report order, each with the term its key must contain.
FOOTERS = (
    ("Total documentry movie in 1995 : ", "Documentary"),
    ("Total missing genres : ", "Missing"),
    ("Total drama and romance both count : ", "Drama_Romance"),
)

# A key containing all of these is left out of the details.
HIDDEN_TERMS = ("Documentary", "Missing", "Drama_Romance")

# A title's year: four digits in parentheses at its end, spaces after them allowed.
TITLE_YEAR_REGEX = r"\((\d{4})\)\s*$"


def movie_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_lines(read_landed(spark, tables_dir, TABLE))


def movies(lines: DataFrame) -> DataFrame:
    """Well-formed lines: ``file_path``, ``byte_offset``, ``title``, ``genres``."""
    return extract_fields(lines, FIELDS, MIN_FIELDS)


def fault() -> Column:
    """Why ``line`` is malformed; NULL if it is not."""
    return F.when(~has_fields("line", MIN_FIELDS), F.lit(TOO_FEW_FIELDS))


def rejects(lines: DataFrame) -> DataFrame:
    return quarantine(lines, fault())


def is_comedy(genres: Column) -> Column:
    return genres.contains("Comedy")


def is_documentary_1995(title: Column, genres: Column) -> Column:
    return genres.contains("Documentary") & title.contains("1995")


def is_gold(title: Column) -> Column:
    return title.contains("Gold")


def is_drama_romance(genres: Column) -> Column:
    return genres.contains("Drama|Romance")


def is_missing(genres: Column) -> Column:
    return genres == ""


# What the five rules look for, in their order.
RULE_NAMES = ("comedy", "documentary in 1995", "gold", "drama and romance", "missing genres")


def rules() -> list[tuple[Column, Column]]:
    """The five (predicate, key) rules of the report, in their order."""
    title, genres = F.col("title"), F.col("genres")
    return [
        (is_comedy(genres), F.concat(title, F.lit(KEY_SEPARATOR), genres)),
        (is_documentary_1995(title, genres), F.lit(DOCUMENTARY_TAG)),
        (is_gold(title), title),
        (is_drama_romance(genres), F.lit(DRAMA_ROMANCE_TAG)),
        (is_missing(genres), F.lit(MISSING_TAG)),
    ]


def tags(lines: DataFrame) -> DataFrame:
    """``file_path``, ``byte_offset``, ``tag``: one row per rule a line meets."""
    return tag_rows(movies(lines), rules())


def tags_and_malformed(rows: DataFrame) -> DataFrame:
    """``tag`` rows of movies with ``title`` and ``genres``, plus one NULL ``tag`` per malformed row.

    A row is malformed when its title or genres is NULL.
    """
    ok = F.col("title").isNotNull() & F.col("genres").isNotNull()
    candidates = F.when(ok, F.array(*[F.when(p, k) for p, k in rules()])).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    tagged = rows.select(ok.alias("ok"), F.explode(candidates).alias("tag"))
    return tagged.where(F.col("tag").isNotNull() | ~F.col("ok")).select("tag")


def movie_lines_as_fields(lines: DataFrame) -> DataFrame:
    """``title`` and ``genres`` of every line, both NULL for lines with fewer than three fields."""
    line = F.col("line")
    well_formed = has_fields(line, MIN_FIELDS)
    return lines.select(*[F.when(well_formed, field(line, i)).alias(name) for name, i in FIELDS.items()])


def tag_counts(lines: DataFrame) -> DataFrame:
    """``key`` tag and ``value`` lines carrying it."""
    return count_by_key(tags(lines), "tag")


def movie_report(lines: DataFrame) -> DataFrame:
    """``movie_fields_report`` of movie lines."""
    return movie_fields_report(movie_lines_as_fields(lines))


def movie_fields_report(rows: DataFrame) -> DataFrame:
    """Tag counts without hidden keys, then the three footers, from ``title`` and ``genres`` rows.

    Details and footers come from the same counts. The hidden-key test also
    reads ``value`` so that Spark keeps it above the aggregate, where both
    branches match and reuse one shuffle; a test on the key alone would be
    pushed below it and the counts computed twice. Malformed lines are counted
    under a NULL key, which becomes the report's malformed marker.
    """
    counts = tags_and_malformed(rows).groupBy(F.col("tag").alias("key")).agg(F.count(F.lit(1)).alias("value"))
    hidden = contains_all("key", HIDDEN_TERMS)
    shown = counts.where(F.col("key").isNull() | ~hidden | (F.col("value") < 0))
    summary = counts.agg(
        *[last_matching("key", "value", term).alias(f"f{i}") for i, (_, term) in enumerate(FOOTERS)]
    )
    footer_rows = summary_rows(summary, [(label, f"f{i}") for i, (label, _) in enumerate(FOOTERS)])
    return append_summary(details(shown), []).unionByName(footer_rows)


def tally_rules(title: Column, genres: Column) -> dict[str, Column]:
    """The three tallies, each with the condition under which a movie counts."""
    return {
        "documentaries_1995": is_documentary_1995(title, genres),
        "missing_genres": is_missing(genres),
        "drama_romance": is_drama_romance(genres),
    }


def tallies(movie_rows: DataFrame) -> DataFrame:
    """One row with the three true tallies, each 0 when nothing matches."""
    rules = tally_rules(F.col("title"), F.col("genres"))
    return movie_rows.agg(*[F.count_if(rule).cast("long").alias(name) for name, rule in rules.items()])


def tallied_lines(landed: DataFrame) -> DataFrame:
    """Line keys and the three tallies' conditions, for lines that meet any; no text is shuffled."""
    line = F.col("line")
    rules = tally_rules(field(line, FIELDS["title"]), field(line, FIELDS["genres"]))
    met = {name: has_fields(line, MIN_FIELDS) & rule for name, rule in rules.items()}
    return line_values(landed, **met).where(" OR ".join(met))


def tally(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One row, ``value``: the number of lines that meet the condition of one tally."""
    return count_where(tallied_lines(read_landed(spark, tables_dir, TABLE)).where(name), F.col(name))


# Queries over a folder of landed tables.


def movie_report_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict job: no rows at all when any line is too short."""
    return numbered_report(movie_report(movie_input(spark, tables_dir)), strict=True)


def movie_report_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_report(movie_report(movie_input(spark, tables_dir)))


def movie_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(movie_input(spark, tables_dir))


def movie_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies(movie_input(spark, tables_dir))


def comedy_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per ``title : genres`` among comedies."""
    rows = movies(movie_input(spark, tables_dir)).where(is_comedy(F.col("genres")))
    return count_by_key(composite_key(rows, ["title", "genres"], KEY_SEPARATOR), "key")


def documentaries_1995(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally(spark, tables_dir, "documentaries_1995")


def documentary_titles_1995(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per title among documentaries whose title contains 1995."""
    rows = filter_contains(movies(movie_input(spark, tables_dir)), [("genres", "Documentary"), ("title", "1995")])
    return count_by_key(rows, "title")


def gold_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = movies(movie_input(spark, tables_dir)).where(is_gold(F.col("title")))
    return count_by_key(rows, "title")


def drama_romance_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally(spark, tables_dir, "drama_romance")


def missing_genres_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally(spark, tables_dir, "missing_genres")


def movie_tally_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = tallied_lines(read_landed(spark, tables_dir, TABLE))
    return found.agg(*[F.count_if(name).cast("long").alias(name) for name in found.columns[2:]])


def title_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on two or more lines, with their line counts."""
    counts = count_by_key(movies(movie_input(spark, tables_dir)), "title")
    return counts.where(F.col("value") >= 2)


def genre_string_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per exact genres text."""
    return count_by_key(movies(movie_input(spark, tables_dir)), "genres")


def genre_pairs(movie_rows: DataFrame) -> DataFrame:
    """Lines that carry both of two genres, in whatever order they are listed.

    Lines with the same genres are counted first, so pairs are made once per set of genres.
    """
    listed = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda genre: genre != ""))
    sets = movie_rows.groupBy(F.array_sort(listed).alias("listed")).agg(F.count("*").alias("movies"))
    firsts = sets.select("listed", "movies", F.posexplode("listed").alias("at", "genre_a"))
    after = F.slice("listed", F.col("at") + 2, F.size("listed"))
    pairs = firsts.select("genre_a", F.explode(after).alias("genre_b"), "movies")
    return pairs.groupBy("genre_a", "genre_b").agg(F.sum("movies").alias("movies"))


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of the catalogue carry both of any two genres."""
    return genre_pairs(movies(movie_input(spark, tables_dir)))


def visible_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts without keys containing all three tally words."""
    return exclude_contains_all(tag_counts(movie_input(spark, tables_dir)), "key", HIDDEN_TERMS)


def missing_footer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing-genres footer on its own."""
    return last_matching_value(tag_counts(movie_input(spark, tables_dir)), MISSING_TAG)


def movie_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags(movie_input(spark, tables_dir))


def movie_tags_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines meet each of the report's five rules per title year, to see which years feed its tallies.

    ``year`` is the title's trailing ``(YYYY)``, or empty when the title has
    none. Counts combine map-side, so a hot year adds one row per task.
    """
    rows = movies(movie_input(spark, tables_dir))
    year = F.regexp_extract(F.col("title"), TITLE_YEAR_REGEX, 1).alias("year")
    met = [F.when(rule, F.lit(name)) for name, (rule, _) in zip(RULE_NAMES, rules(), strict=True)]
    tagged = rows.select(year, F.explode(F.array(*met)).alias("tag"))
    return tagged.where(F.col("tag").isNotNull()).groupBy("year", "tag").agg(
        F.count(F.lit(1)).cast("long").alias("value")
    )


def movie_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title : genres`` for every well-formed line."""
    rows = composite_key(movies(movie_input(spark, tables_dir)), ["title", "genres"], KEY_SEPARATOR)
    return rows.select("file_path", "byte_offset", "key")


def documentaries_1995_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_contains(movies(movie_input(spark, tables_dir)), [("genres", "Documentary"), ("title", "1995")])


def missing_genres_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_empty(movies(movie_input(spark, tables_dir)), "genres").select("file_path", "byte_offset", "title")


# DuckDB reference SQL.

_MOVIES = f"""{fields_cte(TABLE)}, movies AS (
    SELECT file_path, byte_offset, f[2] AS title, f[3] AS genres FROM fields WHERE nf >= 3
)"""

_TAGS = f"""{_MOVIES}, tags AS (
    SELECT file_path, byte_offset, title || ' : ' || genres AS tag FROM movies WHERE contains(genres, 'Comedy')
    UNION ALL SELECT file_path, byte_offset, 'Documentry' FROM movies
        WHERE contains(genres, 'Documentary') AND contains(title, '1995')
    UNION ALL SELECT file_path, byte_offset, title FROM movies WHERE contains(title, 'Gold')
    UNION ALL SELECT file_path, byte_offset, 'Drama_Romance' FROM movies WHERE contains(genres, 'Drama|Romance')
    UNION ALL SELECT file_path, byte_offset, 'Missing' FROM movies WHERE genres = ''
), counts AS (SELECT tag AS key, count(*)::BIGINT AS value FROM tags GROUP BY tag)"""

_HIDDEN = "(contains(key, 'Documentary') AND contains(key, 'Missing') AND contains(key, 'Drama_Romance'))"


def _footer_sql(term: str) -> str:
    return f"(SELECT coalesce(arg_max(value, key) FILTER (WHERE contains(key, '{term}')), 0) FROM counts)::BIGINT"


MOVIE_REPORT_LENIENT_SQL = f"""WITH {_TAGS}, report AS (
    SELECT 0 AS section, key, value FROM counts WHERE NOT {_HIDDEN}
    UNION ALL SELECT 1, '{FOOTERS[0][0]}', {_footer_sql(FOOTERS[0][1])}
    UNION ALL SELECT 2, '{FOOTERS[1][0]}', {_footer_sql(FOOTERS[1][1])}
    UNION ALL SELECT 3, '{FOOTERS[2][0]}', {_footer_sql(FOOTERS[2][1])}
)
SELECT row_number() OVER (ORDER BY section, key)::BIGINT AS pos, key, value FROM report"""

MOVIE_REPORT_STRICT_SQL = MOVIE_REPORT_LENIENT_SQL + " WHERE NOT EXISTS (SELECT 1 FROM fields WHERE nf < 3)"

MOVIE_REJECTS_SQL = f"""WITH {fields_cte(TABLE)}
SELECT file_path, byte_offset, line, '{TOO_FEW_FIELDS}' AS reason FROM fields WHERE nf < 3"""

MOVIE_FIELDS_SQL = f"WITH {_MOVIES} SELECT file_path, byte_offset, title, genres FROM movies"

COMEDY_MOVIES_SQL = f"""WITH {_MOVIES}
SELECT title || ' : ' || genres AS key, count(*)::BIGINT AS value FROM movies
WHERE contains(genres, 'Comedy') GROUP BY 1"""

DOCUMENTARIES_1995_SQL = f"""WITH {_MOVIES}
SELECT count(*) FILTER (WHERE contains(genres, 'Documentary') AND contains(title, '1995'))::BIGINT AS value
FROM movies"""

DOCUMENTARY_TITLES_1995_SQL = f"""WITH {_MOVIES}
SELECT title AS key, count(*)::BIGINT AS value FROM movies
WHERE contains(genres, 'Documentary') AND contains(title, '1995') GROUP BY title"""

GOLD_TITLES_SQL = f"""WITH {_MOVIES}
SELECT title AS key, count(*)::BIGINT AS value FROM movies WHERE contains(title, 'Gold') GROUP BY title"""

DRAMA_ROMANCE_COUNT_SQL = f"""WITH {_MOVIES}
SELECT count(*) FILTER (WHERE contains(genres, 'Drama|Romance'))::BIGINT AS value FROM movies"""

MISSING_GENRES_COUNT_SQL = f"""WITH {_MOVIES}
SELECT count(*) FILTER (WHERE genres = '')::BIGINT AS value FROM movies"""

MOVIE_TALLY_SUMMARY_SQL = f"""WITH {_MOVIES}
SELECT count(*) FILTER (WHERE contains(genres, 'Documentary') AND contains(title, '1995'))::BIGINT
           AS documentaries_1995,
       count(*) FILTER (WHERE genres = '')::BIGINT AS missing_genres,
       count(*) FILTER (WHERE contains(genres, 'Drama|Romance'))::BIGINT AS drama_romance
FROM movies"""

TITLE_LISTING_COUNTS_SQL = f"""WITH {_MOVIES}
SELECT title AS key, count(*)::BIGINT AS value FROM movies GROUP BY title HAVING count(*) >= 2"""

GENRE_STRING_COUNTS_SQL = f"WITH {_MOVIES} SELECT genres AS key, count(*)::BIGINT AS value FROM movies GROUP BY genres"

GENRE_PAIR_COUNTS_SQL = f"""WITH {_MOVIES}, listed AS (
    SELECT DISTINCT file_path, byte_offset, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS movies
FROM listed a JOIN listed b USING (file_path, byte_offset) WHERE a.genre != '' AND a.genre < b.genre GROUP BY ALL"""

VISIBLE_TAG_COUNTS_SQL = f"WITH {_TAGS} SELECT key, value FROM counts WHERE NOT {_HIDDEN}"

MISSING_FOOTER_SQL = f"WITH {_TAGS} SELECT {_footer_sql('Missing')} AS value"

MOVIE_TAGS_SQL = f"WITH {_TAGS} SELECT file_path, byte_offset, tag FROM tags"

MOVIE_KEYS_SQL = f"WITH {_MOVIES} SELECT file_path, byte_offset, title || ' : ' || genres AS key FROM movies"

DOCUMENTARIES_1995_LINES_SQL = f"""WITH {_MOVIES}
SELECT file_path, byte_offset, title, genres FROM movies
WHERE contains(genres, 'Documentary') AND contains(title, '1995')"""

MISSING_GENRES_LINES_SQL = f"WITH {_MOVIES} SELECT file_path, byte_offset, title FROM movies WHERE genres = ''"

MOVIE_TAGS_BY_YEAR_SQL = f"""WITH {_MOVIES}, met AS (
    SELECT coalesce(regexp_extract(title, '\\((\\d{{4}})\\)\\s*$', 1), '') AS year, unnest([
        CASE WHEN contains(genres, 'Comedy') THEN 'comedy' END,
        CASE WHEN contains(genres, 'Documentary') AND contains(title, '1995') THEN 'documentary in 1995' END,
        CASE WHEN contains(title, 'Gold') THEN 'gold' END,
        CASE WHEN contains(genres, 'Drama|Romance') THEN 'drama and romance' END,
        CASE WHEN genres = '' THEN 'missing genres' END]) AS tag
    FROM movies
)
SELECT year, tag, count(*)::BIGINT AS value FROM met WHERE tag IS NOT NULL GROUP BY year, tag"""
