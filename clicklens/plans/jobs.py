"""Batch file jobs: word count, traffic totals and sorts, top-N per course,
secondary sort, movie joins, common friends.

Inputs are tables of file lines (file name, line number, line). Jobs that
produce files write them under a fresh folder of the shared work area and
return the result read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import graph, movies, scores, traffic, wordcount
from clicklens.sources import read_lines, read_table, scan_text, sink_delimited, sink_partitioned, work_dir


def _table(spark, root, name):
    return read_table(spark, root, name)


# Tokens of a comma-separated line: trailing empty tokens dropped, a line of
# only commas gives none, an empty line gives one '' token.
_COMMA_TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"""

WORD_COUNT_JOB_SQL = f"""
SELECT word, count(*) AS count FROM text_lines, unnest({_COMMA_TOKENS_SQL}) AS t(word) GROUP BY word
"""

EXPLODE_TOKENS_SQL = f"""
SELECT file_path, line_no, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position, unnest(tokens) AS token
FROM (SELECT file_path, line_no, {_COMMA_TOKENS_SQL} AS tokens FROM text_lines)
"""

_FLOW_RECORDS_SQL = """
f AS (
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, chr(9) || '+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, chr(9) || '+$', ''), chr(9)) END AS f
    FROM flow_log
),
rec AS (
    SELECT f[2] AS phone, CAST(f[-3] AS BIGINT) AS up, CAST(f[-2] AS BIGINT) AS down FROM f
    WHERE len(f) >= 9 AND regexp_full_match(f[-3], '[0-9]+') AND regexp_full_match(f[-2], '[0-9]+')
),
totals AS (
    SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
           CAST(sum(up) + sum(down) AS BIGINT) AS total
    FROM rec GROUP BY phone
)"""

FLOW_SUM_JOB_SQL = f"WITH {_FLOW_RECORDS_SQL} SELECT phone, up, down, total FROM totals"

FLOW_SORT_JOB_SQL = f"""
WITH {_FLOW_RECORDS_SQL}
SELECT row_number() OVER (ORDER BY total, phone) AS position, phone, up, down, total FROM totals
"""

SINK_DELIMITED_SQL = f"""
WITH {_FLOW_RECORDS_SQL}
SELECT phone || chr(9) || up || chr(9) || down || chr(9) || total AS line FROM totals
"""

SECONDARY_SORT_JOB_SQL = f"""
WITH {_FLOW_RECORDS_SQL}
SELECT phone AS key, row_number() OVER (PARTITION BY phone ORDER BY up) AS seq, up AS value FROM rec
"""

SORT_TWO_KEYS_SQL = f"""
WITH {_FLOW_RECORDS_SQL}
SELECT row_number() OVER (ORDER BY up, down) AS position, up AS first, down AS second FROM rec
"""

_SCORE_LINES_SQL = """
f AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM course_scores),
v AS (
    SELECT file_name, line_no, f[1] AS course, f[2] AS name, f[3:] AS s FROM f
    WHERE len(f) >= 2
      AND len(list_filter(f[3:], lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+([.][0-9]+)?'))) = 0
),
avgs AS (
    SELECT file_name, line_no, course, name,
           CASE WHEN len(s) > 0 THEN list_sum(list_transform(s, lambda x: CAST(x AS DOUBLE))) / len(s) END
               AS avg_score
    FROM v
)"""

SCORE_AVERAGES_SQL = f"WITH {_SCORE_LINES_SQL} SELECT file_name, line_no, course, name, avg_score FROM avgs"

SINK_PARTITIONED_SQL = SCORE_AVERAGES_SQL

COURSE_TOP3_JOB_SQL = f"""
WITH {_SCORE_LINES_SQL},
r AS (
    SELECT course, CAST(row_number() OVER (PARTITION BY course ORDER BY avg_score DESC NULLS LAST, name)
               AS INTEGER) AS rank, name, avg_score
    FROM avgs
)
SELECT * FROM r WHERE rank <= 3
"""

_MOVIE_LINES_SQL = """
ml AS (SELECT string_split(line, chr(9)) AS f FROM movie_files WHERE file_name = 'movies.dat'),
mv AS (
    SELECT f[1] AS movie_id, f[2] AS title,
           CASE WHEN len(f) >= 3 THEN array_to_string(f[3:], chr(9)) END AS genres
    FROM ml
),
rl AS (SELECT string_split(line, chr(9)) AS f FROM movie_files WHERE starts_with(file_name, 'ratings')),
rt AS (SELECT f[1] AS user_id, f[2] AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating, f[4] AS ts FROM rl)"""

MOVIE_REDUCE_JOIN_JOB_SQL = f"""
WITH {_MOVIE_LINES_SQL}
SELECT mv.movie_id, mv.title, mv.genres, rt.user_id, rt.rating, rt.ts FROM rt JOIN mv USING (movie_id)
"""

MOVIE_RATING_REPORT_SQL = f"""
WITH {_MOVIE_LINES_SQL},
good AS (
    SELECT f[2] AS movie_id, CAST(f[3] AS DECIMAL(18, 6)) AS rating FROM rl
    WHERE regexp_full_match(f[3], '[0-9]+([.][0-9]+)?')
),
per AS (SELECT movie_id, count(*) AS ratings, sum(rating) AS total FROM good GROUP BY movie_id),
g AS (
    SELECT genre, movie_id, title, ratings, floor((200 * total + ratings) / (2 * ratings)) / 100 AS avg_rating
    FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM mv JOIN per USING (movie_id))
    WHERE genre <> ''
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, ratings DESC, movie_id, title)
           AS INTEGER) AS rank, movie_id, title, ratings, avg_rating
FROM g
"""

MOVIE_MAP_JOIN_JOB_SQL = f"""
WITH {_MOVIE_LINES_SQL}
SELECT DISTINCT TRY_CAST(rt.user_id AS BIGINT) AS user_id, rt.movie_id, rt.rating, rt.ts, mv.title, mv.genres,
       u.sex, u.age, u.professional
FROM rt LEFT JOIN mv USING (movie_id) LEFT JOIN user_info u ON u.user_id = TRY_CAST(rt.user_id AS BIGINT)
"""

COGROUP_LISTS_SQL = f"""
WITH {_MOVIE_LINES_SQL},
ids AS (SELECT movie_id FROM mv UNION SELECT movie_id FROM rt)
SELECT ids.movie_id,
       coalesce((SELECT list_sort(list(title)) FROM mv WHERE mv.movie_id = ids.movie_id), []) AS titles,
       coalesce((SELECT list_sort(list(rating)) FROM rt WHERE rt.movie_id = ids.movie_id), []) AS ratings
FROM ids
"""

SUM_BY_KEY_SQL = f"WITH {_MOVIE_LINES_SQL} SELECT movie_id, sum(rating) AS total FROM rt GROUP BY movie_id"

GROUP_COLLECT_SQL = f"""
WITH {_MOVIE_LINES_SQL} SELECT user_id, list_sort(list(movie_id)) AS movie_ids FROM rt GROUP BY user_id
"""

_FRIEND_EDGES_SQL = """
e0 AS (
    SELECT trim(split_part(line, ':', 1)) AS owner,
           CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END AS rest
    FROM friend_lists
),
e AS (
    SELECT DISTINCT owner, trim(fr) AS friend FROM e0, unnest(string_split(rest, ',')) AS t(fr)
    WHERE trim(fr) <> '' AND owner <> '' AND owner <> trim(fr)
)"""

INVERT_ADJACENCY_SQL = f"WITH {_FRIEND_EDGES_SQL} SELECT friend, list_sort(list(owner)) AS users FROM e GROUP BY friend"

COMMON_FRIENDS_JOB_SQL = f"""
WITH {_FRIEND_EDGES_SQL}
SELECT a.owner AS user_a, b.owner AS user_b, list_sort(list(a.friend)) AS friends
FROM e a JOIN e b ON a.friend = b.friend AND a.owner < b.owner
GROUP BY a.owner, b.owner
"""


FRIEND_SUGGESTION_SQL = f"""
WITH {_FRIEND_EDGES_SQL},
v AS (
    SELECT a.owner AS user, b.friend AS suggested, count(*) AS via
    FROM e a JOIN e b ON a.friend = b.owner AND a.owner <> b.friend
    GROUP BY a.owner, b.friend
)
SELECT user, CAST(row_number() OVER w AS INTEGER) AS rank, suggested, via
FROM v ANTI JOIN e ON v.user = e.owner AND v.suggested = e.friend
WINDOW w AS (PARTITION BY user ORDER BY via DESC, suggested) QUALIFY row_number() OVER w <= 10
"""

WORD_INDEX_SQL = """
WITH w AS (
    SELECT word, file_path, count(*) AS count
    FROM text_lines, unnest(regexp_split_to_array(line, '[, \\n\\r]+')) AS t(word)
    WHERE word <> '' GROUP BY word, file_path
)
SELECT word, file_path, count, count(*) OVER (PARTITION BY word) AS files FROM w
"""


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count comma-separated tokens over all text files of a folder and write
    ``word TAB count`` lines to a new output folder; returns the counts read
    back from that folder."""
    out = work_dir(spark, "word_count")
    sink_delimited(wordcount.word_count(read_lines(spark, folder), "line", ","), out, "\t", "errorifexists")
    pattern = r"(?s)^(.*)\t([0-9]+)\z"
    return read_lines(spark, out).select(
        F.regexp_extract("line", pattern, 1).alias("word"), F.regexp_extract("line", pattern, 2).cast("bigint").alias("count")
    )


def word_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index over all text files of a folder."""
    return wordcount.word_index(scan_text(spark, folder))


def explode_tokens(spark: SparkSession, root: str) -> DataFrame:
    return wordcount.explode_tokens(_table(spark, root, "text_lines"), "line", ",", ["file_path", "line_no"])


def flow_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone up, down and total bytes, written as tab-separated text
    (replacing the output folder); invalid lines go to a quarantine folder
    with their file name and line number."""
    lines = _table(spark, root, "flow_log")
    base = work_dir(spark, "flow_sum")
    traffic.flow_rejects(lines, ["file_name", "line_no", "line"]).write.mode("overwrite").parquet(f"{base}/quarantine")
    totals = traffic.traffic_totals(traffic.flow_records(lines))
    sink_delimited(totals, f"{base}/totals", "\t", "overwrite")
    return read_totals(spark, f"{base}/totals")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    f = F.split(F.col("line"), "\t", -1)
    return read_lines(spark, path).select(
        F.get(f, 0).alias("phone"),
        F.get(f, 1).cast("bigint").alias("up"),
        F.get(f, 2).cast("bigint").alias("down"),
        F.get(f, 3).cast("bigint").alias("total"),
    )


def flow_sort_job(spark: SparkSession, root: str) -> DataFrame:
    """Chained traffic job: totals, then all phones sorted ascending by total
    (ties by phone), written as tab-separated text to a new folder."""
    totals = traffic.traffic_totals(traffic.flow_records(_table(spark, root, "flow_log")))
    ordered = traffic.traffic_sorted(totals)
    out = work_dir(spark, "flow_sort")
    sink_delimited(ordered, out, "\t", "errorifexists")
    f = F.split(F.col("line"), "\t", -1)
    return read_lines(spark, out).select(
        F.get(f, 0).cast("bigint").alias("position"),
        F.get(f, 1).alias("phone"),
        F.get(f, 2).cast("bigint").alias("up"),
        F.get(f, 3).cast("bigint").alias("down"),
        F.get(f, 4).cast("bigint").alias("total"),
    )


def sink_delimited_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals written twice in overwrite mode (one copy remains),
    then refused in error mode; returns the lines read back."""
    # Computed once and checkpointed: the three writes below reuse it.
    totals = traffic.traffic_totals(traffic.flow_records(_table(spark, root, "flow_log"))).checkpoint(eager=True)
    out = work_dir(spark, "sink_delimited")
    sink_delimited(totals, out, "\t", "overwrite")
    sink_delimited(totals, out, "\t", "overwrite")
    try:
        sink_delimited(totals, out, "\t", "error")
    except Exception as exc:  # the folder exists, so error mode must refuse
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError("error mode wrote over an existing folder")
    return read_lines(spark, out)


def secondary_sort_job(spark: SparkSession, root: str) -> DataFrame:
    """(phone, up bytes) pairs clustered by phone, sorted by phone then bytes
    within each partition, with a per-phone sequence number."""
    recs = traffic.flow_records(_table(spark, root, "flow_log"))
    pairs = recs.select(F.col("phone").alias("key"), F.col("up").alias("value"))
    return traffic.secondary_sort(pairs).select("key", "seq", "value")


def sort_two_keys(spark: SparkSession, root: str) -> DataFrame:
    recs = traffic.flow_records(_table(spark, root, "flow_log"))
    pairs = recs.select(F.col("up").alias("first"), F.col("down").alias("second"))
    return traffic.sort_two_keys(pairs)


def score_averages(spark: SparkSession, root: str) -> DataFrame:
    return scores.score_averages(_table(spark, root, "course_scores"), ["file_name", "line_no"])


def course_top3_job(spark: SparkSession, root: str) -> DataFrame:
    """Three best records per course; set-aside lines are quarantined."""
    lines = _table(spark, root, "course_scores")
    base = work_dir(spark, "course_top3")
    scores.score_rejects(lines, ["file_name", "line_no", "line"]).write.mode("overwrite").parquet(
        f"{base}/quarantine"
    )
    return scores.course_top_n(scores.score_averages(lines), 3)


def sink_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Score averages written with one folder per course, read back. Folder
    names can't hold every text, so the files keep the course too."""
    avgs = scores.score_averages(_table(spark, root, "course_scores"), ["file_name", "line_no"])
    out = work_dir(spark, "sink_partitioned")
    sink_partitioned(avgs.withColumn("course_text", F.col("course")), out, "course")
    back = spark.read.option("basePath", out).parquet(out)
    return back.select("file_name", "line_no", F.col("course_text").alias("course"), "name", "avg_score")


def movie_reduce_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with their ratings, from a folder with ``movies.dat`` and files
    whose names start with ``ratings``."""
    return movies.reduce_side_join(scan_text(spark, folder))


def movie_rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies of each genre ranked by average rating, from the same kind of
    folder. Lines without a readable rating go to a quarantine folder."""
    files = scan_text(spark, folder)
    movies.rating_rejects(files).write.parquet(f"{work_dir(spark, 'movie_ratings')}/quarantine")
    return movies.rating_report(files)


def movie_map_join_job(spark: SparkSession, root: str) -> DataFrame:
    return movies.map_side_join(_table(spark, root, "movie_files"), _table(spark, root, "user_info"))


def cogroup_lists(spark: SparkSession, root: str) -> DataFrame:
    return movies.titles_and_ratings(_table(spark, root, "movie_files"))


def sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    return movies.rating_totals(_table(spark, root, "movie_files"))


def group_collect(spark: SparkSession, root: str) -> DataFrame:
    return movies.movies_per_user(_table(spark, root, "movie_files"))


def invert_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return graph.invert_adjacency(graph.friend_edges(_table(spark, root, "friend_lists")))


def common_friends_job(spark: SparkSession, root: str) -> DataFrame:
    return graph.common_friends(graph.friend_edges(_table(spark, root, "friend_lists")))


def friend_suggestion_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten people each user may know."""
    return graph.friend_suggestions(graph.friend_edges(_table(spark, root, "friend_lists")))
