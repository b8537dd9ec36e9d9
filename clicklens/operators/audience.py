"""How users come back, what they search for, and where they leave the shop."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import digit_id, parse_strict_utc, utc_date_of_text


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many acted each number of days
    later. Days are those of strictly parsed action times; other rows are
    skipped. The log shrinks to one row per user and day before it is joined."""
    days = actions.select("user_id", utc_date_of_text("action_time").alias("day")).where("day is not null").distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    returns = (
        days.join(first, "user_id")
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    cohorts = returns.where("days_later = 0").select("cohort_day", F.col("users").alias("cohort_users"))
    return returns.join(cohorts, "cohort_day").select(
        "cohort_day", "days_later", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retention")
    )


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category, the sessions that clicked it, then ordered from it, then
    paid. An order counts from the session's first click on the category on, a
    payment from the first such order on.

    Each session and category is first reduced to its first click and its last
    payment: some payment follows an order exactly if the last one does."""
    ts = parse_strict_utc("action_time")
    rows = actions.withColumn("ts", ts).where("ts is not null")

    def events(column: str) -> DataFrame:
        named = rows.select("session_id", digit_id(column).alias("category_id"), "ts")
        return named.where("category_id is not null")

    keys = ["session_id", "category_id"]
    clicks = events("click_category_id").groupBy(keys).agg(F.min("ts").alias("clicked"))
    pays = events("pay_category_id").groupBy(keys).agg(F.max("ts").alias("paid"))
    orders = events("order_category_id").join(clicks, keys).where("ts >= clicked")
    orders = orders.groupBy(keys).agg(F.min("ts").alias("ordered"))
    steps = clicks.join(orders, keys, "left").join(pays, keys, "left")
    counts = steps.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("click_sessions"),
        F.count("ordered").alias("order_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("pay_sessions"),
    )
    return counts.select(
        "*",
        (F.col("order_sessions") / F.col("click_sessions")).alias("order_rate"),
        F.try_divide("pay_sessions", "order_sessions").alias("pay_rate"),
    )


def composed(texts: pd.Series) -> pd.Series:
    """Composed Unicode form, which Spark has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def daily_hot_keywords(actions: DataFrame, top: int = 10) -> DataFrame:
    """Per load date, the ``top`` keywords searched by the most users, ties in
    order of the keyword. Keywords differ neither by case, surrounding spaces
    nor the way accents are encoded. Only different keywords go through Python."""
    searched = actions.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("day"),
        "user_id",
        F.explode(F.split("search_keywords", ",")).alias("part"),
    )
    searched = searched.select("day", "user_id", F.lower(F.trim("part")).alias("part"))
    searched = searched.where("day is not null and part != ''").distinct()
    users = (
        searched.select("day", "user_id", F.pandas_udf(composed, "string")("part").alias("keyword"))
        .distinct()
        .groupBy("day", "keyword")
        .agg(F.count("user_id").alias("users"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("users"), "keyword"))
    return users.withColumn("rank", rank).where(F.col("rank") <= top).select("day", "rank", "keyword", "users")
