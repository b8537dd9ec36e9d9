"""Movie and rating files told apart by file name, and their joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.relational import cogroup_lists, join_dimension, with_position

MOVIES_FILE = "movies.dat"
RATINGS_PREFIX = "ratings"


def movies(files: DataFrame) -> DataFrame:
    """Movie lines: ``movie_id``, ``title`` (kept whole, even with '::'),
    ``genres``."""
    f = F.split(F.col("line"), "\t", 3)
    return files.where(F.col("file_name") == MOVIES_FILE).select(
        F.get(f, 0).alias("movie_id"), F.get(f, 1).alias("title"), F.get(f, 2).alias("genres")
    )


def ratings(files: DataFrame) -> DataFrame:
    """Rating lines: ``user_id``, ``movie_id`` (text), ``rating`` (double),
    ``ts`` (text)."""
    f = F.split(F.col("line"), "\t", -1)
    return files.where(F.col("file_name").startswith(RATINGS_PREFIX)).select(
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("movie_id"),
        F.get(f, 2).try_cast("double").alias("rating"),
        F.get(f, 3).alias("ts"),
    )


def reduce_side_join(files: DataFrame) -> DataFrame:
    """Every (movie line, rating line) pair with equal movie id text,
    duplicates kept; unmatched lines drop."""
    m, r = movies(files), ratings(files)
    return join_dimension(r, m, "movie_id", "inner").select(
        "movie_id", "title", "genres", "user_id", "rating", "ts"
    )


def map_side_join(files: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings enriched with movie and user attributes; misses leave NULLs
    and the rating stays; identical output rows collapse."""
    r = ratings(files).withColumn("uid", F.col("user_id").try_cast("bigint"))
    m = movies(files)
    u = users.select(F.col("user_id").alias("uid"), "sex", "age", "professional")
    out = join_dimension(join_dimension(r, m, "movie_id", "left"), u, "uid", "left")
    return out.select(
        F.col("uid").alias("user_id"), "movie_id", "rating", "ts", "title", "genres", "sex", "age", "professional"
    ).distinct()


def titles_and_ratings(files: DataFrame) -> DataFrame:
    """Per movie id on either side: sorted titles and sorted ratings."""
    return cogroup_lists(movies(files), ratings(files), "movie_id", "title", "rating", "titles", "ratings")


def _counted_rating() -> Column:
    """The rating as a decimal with six places, or NULL where the text is not
    digits with an optional fraction."""
    text = F.get(F.split(F.col("line"), "\t", -1), 2)
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("decimal(18,6)"))


def rating_rejects(files: DataFrame) -> DataFrame:
    """Rating lines whose rating is not a decimal number."""
    return files.where(F.col("file_name").startswith(RATINGS_PREFIX) & _counted_rating().isNull())


def rating_report(files: DataFrame) -> DataFrame:
    """Every rated movie line under each of its genres, ranked in the genre by
    average rating, then number of ratings, movie id and title.

    Averages are rounded half up to two decimals in exact arithmetic. Ranks come
    from one global sort, so a genre that holds most movies is still spread over
    many tasks."""
    rated = files.where(F.col("file_name").startswith(RATINGS_PREFIX)).select(
        F.get(F.split(F.col("line"), "\t", -1), 1).alias("movie_id"), _counted_rating().alias("rating")
    )
    per_movie = rated.where("rating is not null").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total")
    )
    hundredths = F.expr("(200 * total + ratings) div (2 * ratings)")
    rows = movies(files).join(per_movie, "movie_id").select(
        F.explode(F.array_distinct(F.split("genres", r"\|", -1))).alias("genre"),
        "movie_id", "title", "ratings", (hundredths / 100).cast("double").alias("avg_rating"),
    )
    order = ["genre", F.desc("avg_rating"), F.desc("ratings"), "movie_id", "title"]
    placed = with_position(rows.where("genre <> ''"), order)
    first = placed.groupBy("genre").agg(F.min("position").alias("first"))
    return placed.join(first, "genre").select(
        "genre", (F.col("position") - F.col("first") + 1).cast("int").alias("rank"),
        "movie_id", "title", "ratings", "avg_rating",
    )


def rating_totals(files: DataFrame) -> DataFrame:
    return ratings(files).groupBy("movie_id").agg(F.sum("rating").cast("double").alias("total"))


def movies_per_user(files: DataFrame) -> DataFrame:
    return ratings(files).groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
