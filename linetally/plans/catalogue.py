"""A film catalogue from the movie lines: one entry per title, with all its ids and genres.

Unlike the movie report, which splits lines at every comma, the catalogue reads
quoted titles, so ``7,"Postman, The (1994)",Drama`` is one film of one genre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.movies import TABLE
from linetally.plans.sql import lines_cte
from linetally.sources.landed import line_values, read_landed

# Groups: id, title between double quotes (a doubled one stands for itself), plain title, genres.
MOVIE_REGEX = r'(?s)\A([0-9]+),(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*))(?:,([^,]*))?'

# A title with its leading word moved behind a comma: "Postman, The (1994)".
MOVED_WORD_REGEX = r"(?s)\A(.+), ([^ ,]+) (\([0-9]{4}\))\z"

NO_GENRES = "(no genres listed)"


def movie_field(group: int) -> Column:
    """A group of ``MOVIE_REGEX`` in ``line``; empty where the line has none."""
    return F.regexp_extract("line", MOVIE_REGEX, group)


def natural_title(title: Column) -> Column:
    """The title as it is spoken: ``Postman, The (1994)`` becomes ``The Postman (1994)``."""
    return F.regexp_replace(title, MOVED_WORD_REGEX, "$2 $1 $3")


def films(landed: DataFrame) -> DataFrame:
    """``movie_id``, ``title`` and ``genres`` text of each line with a numeric id and a title."""
    quoted = F.replace(movie_field(2), F.lit('""'), F.lit('"'))
    title = F.when(quoted != "", quoted).otherwise(movie_field(3))
    found = line_values(landed, movie_id=movie_field(1), title=natural_title(title), genres=movie_field(4))
    return found.where("movie_id != '' AND title != ''")


def catalogue(film_rows: DataFrame) -> DataFrame:
    """One row per title: its distinct ids and genres, each sorted by bytes and joined by ``|``, and its lines."""
    listed = F.array_distinct(F.flatten(F.collect_set(F.split("genres", r"\|"))))
    genres = F.filter(listed, lambda genre: (genre != "") & (genre != NO_GENRES))
    return film_rows.groupBy("title").agg(
        F.array_join(F.array_sort(F.collect_set("movie_id")), "|").alias("movie_ids"),
        F.array_join(F.array_sort(genres), "|").alias("genres"),
        F.count("*").alias("lines"),
    )


def movie_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue of all landed movie lines."""
    return catalogue(films(read_landed(spark, tables_dir, TABLE)))


MOVIE_CATALOGUE_SQL = f"""WITH {lines_cte(TABLE)}, parsed AS (
    SELECT regexp_extract(line, '(?s)^([0-9]+),(?:"((?:[^"]|"")*)"(?:$|,([^,]*))|([^,]*)(?:,([^,]*))?)',
                          ['id', 'quoted', 'quoted_genres', 'plain', 'plain_genres']) AS m
    FROM lines
), named AS (
    SELECT m.id AS id, m.quoted_genres || m.plain_genres AS genres,
           CASE WHEN m.quoted != '' THEN replace(m.quoted, '""', '"') ELSE m.plain END AS title
    FROM parsed WHERE m.id != ''
), films AS (
    SELECT id, string_split(genres, '|') AS genres,
           regexp_replace(title, '(?s)^(.+), ([^ ,]+) (\\([0-9]{{4}}\\))$', '\\2 \\1 \\3') AS title
    FROM named WHERE title != ''
)
SELECT title, array_to_string(list_sort(list(DISTINCT id)), '|') AS movie_ids,
       array_to_string(list_sort(list_filter(list_distinct(flatten(list(genres))), lambda g: g NOT IN ('', '{NO_GENRES}'))), '|') AS genres,
       count(*)::BIGINT AS lines
FROM films GROUP BY title"""
