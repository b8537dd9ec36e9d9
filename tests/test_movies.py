"""Movie jobs that start from a folder of text files."""

import pytest

from clicklens.operators import movies
from clicklens.plans import jobs
from clicklens.sources import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.movie_reduce_join_job, jobs.MOVIE_REDUCE_JOIN_JOB_SQL),
        (jobs.movie_rating_report_job, jobs.MOVIE_RATING_REPORT_SQL),
    ],
)
def test_job_from_text_folder(spark, small_root, scratch, job, sql):
    rows = read_table(spark, small_root, "movie_files").select("line", "file_name").where("line is not null")
    for name, own in rows.toPandas().groupby("file_name"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.writelines(f"{line}\n" for line in own["line"])
    assert_same(job(spark, scratch), duck(small_root), sql)


def test_ratings_round_half_up_and_bad_ones_are_set_aside(spark):
    """Made-up movies and ratings."""
    lines = [
        ("movies.dat", "1\tOne :: a\tDrama|Drama|"), ("movies.dat", "2\tTwo\tDrama|War"), ("movies.dat", "3\tUnrated\tWar"),
        ("ratings.dat", "7\t1\t2.67\t0"), ("ratings.dat", "7\t1\t2.68\t0"), ("ratings.dat", "7\t2\t4\t0"),
        ("ratings.dat", "7\t2\tfour\t0"), ("ratings.dat", "7\t2\t-1\t0"), ("ratings.dat", "7\t9\t5\t0"),
    ]
    files = spark.createDataFrame(lines, "file_name string, line string")
    assert {tuple(r) for r in movies.rating_report(files).collect()} == {
        ("Drama", 1, "2", "Two", 1, 4.0), ("Drama", 2, "1", "One :: a", 2, 2.68), ("War", 1, "2", "Two", 1, 4.0)
    }
    assert sorted(r.line.split("\t")[2] for r in movies.rating_rejects(files).collect()) == ["-1", "four"]
