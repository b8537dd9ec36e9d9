"""Session and category analytics over the action log.

The action log has one row per action (search, click, order or pay). Ids
arrive as text; the analytics count an id only when its text is ASCII digits
(see ``clicklens.functions.ids``). Every aggregate here is a single
``groupBy`` with map-side partial aggregation, so the shuffle carries one row
per (partition, key), never the raw actions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import digit_id, parse_strict_utc
from clicklens.operators.relational import join_dimension, with_position

# Step-length buckets: (label, lowest, highest), both ends inclusive.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_29", 10, 29),
    ("30_59", 30, 59),
    ("60", 60, None),
]

# Visit-length buckets in seconds: (label, lowest, highest), half-open [lo, hi).
VISIT_BUCKETS = [
    ("0s", 0, 1),
    ("1s_4s", 1, 4),
    ("4s_7s", 4, 7),
    ("7s_10s", 7, 10),
    ("10s_30s", 10, 30),
    ("30s_60s", 30, 60),
    ("1m_3m", 60, 180),
    ("3m_10m", 180, 600),
    ("10m_30m", 600, 1800),
    ("30m", 1800, None),
]

CATEGORY_ROLES = [
    ("click", "click_category_id"),
    ("order", "order_category_id"),
    ("pay", "pay_category_id"),
]


def category_roles(actions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unpivot the three category columns into ``(category_id, role)`` rows,
    keeping only valid (ASCII-digit) ids. ``keep`` carries extra columns."""
    keep = keep or []
    pairs = F.array(
        *[F.struct(F.lit(role).alias("role"), digit_id(col).alias("category_id")) for role, col in CATEGORY_ROLES]
    )
    return (
        actions.select(*keep, F.explode(pairs).alias("r"))
        .select(*keep, "r.category_id", "r.role")
        .where(F.col("category_id").isNotNull())
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per valid category id (one row can feed
    several counts; repeats count each time; missing counts are 0)."""
    return (
        category_roles(actions)
        .groupBy("category_id")
        .agg(
            F.count_if(F.col("role") == "click").alias("click_count"),
            F.count_if(F.col("role") == "order").alias("order_count"),
            F.count_if(F.col("role") == "pay").alias("pay_count"),
        )
    )


def rank_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, orders, payments (all descending), then
    lower id; ``rank`` numbers them from 1. Planned as a bounded top-k."""
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    return rank_categories(category_action_counts(actions), n)


def category_universe(actions: DataFrame) -> DataFrame:
    """Every valid category id clicked, ordered or paid at least once."""
    return category_roles(actions).select("category_id").distinct()


def session_steps(actions: DataFrame) -> DataFrame:
    """Rows per session id (repeats count)."""
    return actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("step_length"))


def _visit_length(ts: Column) -> Column:
    """Latest minus earliest parsable time in whole seconds; 0 without times."""
    return F.coalesce(F.unix_seconds(F.max(ts)) - F.unix_seconds(F.min(ts)), F.lit(0)).cast("bigint")


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: smallest user, first parsable time, visit length,
    step count, distinct non-empty keywords and distinct valid clicked
    categories (both sorted; empty arrays rather than NULL)."""
    ts = parse_strict_utc("action_time")
    kws = F.filter(F.split(F.col("search_keywords"), ",", -1), lambda t: t != "")
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min(ts).alias("start_time"),
        _visit_length(ts).alias("visit_length"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(kws)))).alias("keywords"),
        F.array_sort(F.collect_set(digit_id("click_category_id"))).alias("click_category_ids"),
    )


def _bucket_counts(lengths: DataFrame, col: str, buckets, inclusive_hi: bool) -> DataFrame:
    """Sessions per bucket in one global aggregate (partial per partition),
    unpivoted to one row per bucket with empty buckets as 0."""
    x = F.col(col)
    counts = []
    for label, lo, hi in buckets:
        cond = x >= lo
        if hi is not None:
            cond = cond & ((x <= hi) if inclusive_hi else (x < hi))
        counts.append(F.count_if(cond).alias(f"b{len(counts)}"))
    agg = lengths.agg(F.count(F.lit(1)).alias("total"), *counts)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").alias("sessions"))
                for i, (label, _, _) in enumerate(buckets)
            ]
        )
    ).alias("s")
    return agg.select("total", stack).select(
        "s.bucket",
        F.col("s.sessions").cast("bigint").alias("sessions"),
        F.try_divide(F.col("s.sessions").cast("double"), F.col("total").cast("double")).alias("ratio"),
    )


def session_step_distribution(actions: DataFrame) -> DataFrame:
    """Sessions per step-length bucket and their share of all sessions."""
    return _bucket_counts(session_steps(actions), "step_length", STEP_BUCKETS, inclusive_hi=True)


def session_visit_lengths(actions: DataFrame) -> DataFrame:
    return actions.groupBy("session_id").agg(visit_length_agg().alias("visit_length"))


def visit_length_agg() -> Column:
    """Aggregate: visit length of a group of actions in whole seconds."""
    return _visit_length(parse_strict_utc("action_time"))


def session_duration_distribution(actions: DataFrame) -> DataFrame:
    """Sessions per visit-length bucket and their share of all sessions."""
    return _bucket_counts(session_visit_lengths(actions), "visit_length", VISIT_BUCKETS, inclusive_hi=False)


@dataclass(frozen=True)
class SessionParams:
    """Selection parameters of a session report; ``None`` disables a filter.
    List-valued parameters hold the comma-separated text of the task."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: str | None = None
    end_age: str | None = None
    professionals: str | None = None
    cities: str | None = None
    sex: str | None = None
    keywords: str | None = None
    category_ids: str | None = None


def _choices(text: str | None) -> list[str] | None:
    return None if text is None or text == "" else text.split(",")


def _as_int(text: str | None) -> int | None:
    """An age bound as Spark casts text to INT: optional spaces and sign
    around ASCII digits, within INT range; anything else is missing."""
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def session_filter(
    actions: DataFrame, users: DataFrame, p: SessionParams, extra: list[Column] | None = None
) -> DataFrame:
    """Sessions (``session_id``, ``user_id``) that pass every given filter.

    Actions must already be limited to the date range. Per session, one
    aggregate computes the smallest user and whether any searched keyword or
    valid clicked category matches; the user's profile is then joined for the
    age, profession, city and sex tests. A session whose user has no profile
    fails any user filter. Filters without a parameter are not planned at all.
    ``extra`` adds per-session aggregate columns computed in the same pass.
    """
    keywords = _choices(p.keywords)
    cats = None
    if _choices(p.category_ids) is not None:
        cats = [int(c) for c in _choices(p.category_ids) if re.fullmatch("[0-9]+", c)]
    aggs = [F.min("user_id").alias("user_id"), *(extra or [])]
    if keywords is not None:
        tokens = F.split(F.col("search_keywords"), ",", -1)
        hit = F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(k) for k in keywords])), F.lit(False))
        aggs.append(F.bool_or(hit).alias("kw_hit"))
    if cats is not None:
        hit = F.coalesce(digit_id("click_category_id").isin(*cats), F.lit(False)) if cats else F.lit(False)
        aggs.append(F.bool_or(hit).alias("cat_hit"))
    sessions = actions.groupBy("session_id").agg(*aggs)
    cond = F.lit(True)
    if keywords is not None:
        cond = cond & F.col("kw_hit")
    if cats is not None:
        cond = cond & F.col("cat_hit")
    sessions = sessions.where(cond)

    lo, hi = _as_int(p.start_age), _as_int(p.end_age)
    profs, cities = _choices(p.professionals), _choices(p.cities)
    sex = p.sex if p.sex not in (None, "") else None
    ucond = F.lit(True)
    if lo is not None and hi is not None:
        ucond = ucond & F.col("age").between(lo, hi)
    if profs is not None:
        ucond = ucond & F.col("professional").isin(*profs)
    if cities is not None:
        ucond = ucond & F.col("city").isin(*cities)
    if sex is not None:
        ucond = ucond & (F.col("sex") == sex)
    if (lo is not None and hi is not None) or profs is not None or cities is not None or sex is not None:
        profiles = users.where(ucond).select("user_id")
        sessions = sessions.join(profiles, "user_id", "left_semi")
    return sessions.select("session_id", "user_id", *[c for c in sessions.columns if c not in (
        "session_id", "user_id", "kw_hit", "cat_hit")])


def _with_previous_page(actions: DataFrame) -> DataFrame:
    """Every action with a parsable time as (session_id, from_page, to_page):
    its page and the page of the session's previous action in (time, page)
    order (NULL for a session's first action).

    A window over the session would sort each session in one task, and one
    session may hold a large share of the log. Instead, one range-partitioned
    global sort numbers the actions, so a long session spans many tasks, and
    each action meets its predecessor through an equi-join on the unique
    position, which spreads evenly."""
    ts = parse_strict_utc("action_time")
    timed = actions.select("session_id", "page_id", ts.alias("ts")).where(F.col("ts").isNotNull())
    numbered = with_position(timed, ["session_id", "ts", "page_id"], "pos").select("pos", "session_id", "page_id")
    previous = numbered.select(
        (F.col("pos") + 1).alias("pos"), F.col("session_id").alias("prev_session"), F.col("page_id").alias("prev_page")
    )
    return numbered.join(previous, "pos", "left").select(
        "session_id",
        F.when(F.col("prev_session") == F.col("session_id"), F.col("prev_page")).alias("from_page"),
        F.col("page_id").alias("to_page"),
    )


def page_jumps(actions: DataFrame) -> DataFrame:
    """(session_id, from_page, to_page) for every pair of consecutive actions
    of a session, ordered by parsable action time, then page. Actions whose
    time does not parse are left out."""
    return _with_previous_page(actions).where(F.col("from_page").isNotNull())


def page_conversion(actions: DataFrame, flow: list[int]) -> DataFrame:
    """Conversion along a page flow p1, p2, ..., pn: for each step, the jumps
    from one page straight to the next, and their share of the jumps into the
    step's first page (of all timed visits to p1 for the first step). One
    global numbering orders the sessions (see ``_with_previous_page``); one
    global aggregate then counts the visits and every step at once."""
    steps = list(zip(flow, flow[1:]))
    counts = _with_previous_page(actions).agg(
        F.count_if(F.col("to_page") == flow[0]).alias("v"),
        *[F.count_if((F.col("from_page") == a) & (F.col("to_page") == b)).alias(f"j{i}") for i, (a, b) in enumerate(steps)],
    )
    parts = []
    for i, (a, b) in enumerate(steps):
        prev = F.col("v") if i == 0 else F.col(f"j{i - 1}")
        parts.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(a).cast("bigint").alias("from_page"),
                F.lit(b).cast("bigint").alias("to_page"),
                F.col(f"j{i}").cast("bigint").alias("jumps"),
                F.try_divide(F.col(f"j{i}").cast("double"), prev.cast("double")).alias("rate"),
            )
        )
    return counts.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def top_category_sessions(actions: DataFrame, n_categories: int = 10, n_sessions: int = 10) -> DataFrame:
    """For each of the top categories, the sessions that clicked it most
    (ties by lower session id). Clicks are counted per (category, session)
    only for the top categories, a table of ``n_categories`` rows that is
    broadcast; the per-category cut is a group limit before the shuffle."""
    top = top_categories(actions, n_categories).select("category_id")
    clicks = actions.select("session_id", digit_id("click_category_id").alias("category_id")).where(
        F.col("category_id").isNotNull()
    )
    per_session = (
        clicks.join(F.broadcast(top), "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("clicks"), F.asc("session_id"))
    return (
        per_session.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n_sessions)
        .select("category_id", "rank", "session_id", "clicks")
    )


# ------------------------------------------------------- many tasks in one plan
#
# The functions below serve a whole table of report tasks at once. The action
# log is first reduced to a row per day and session; only those rows, not the
# actions, are paired with the tasks that ask for their day.


def session_days(actions: DataFrame, filters: DataFrame) -> DataFrame:
    """The log as a row per load date and session: the smallest ``user_id``, the
    number of ``steps``, the ``first`` and ``last`` parsable time, those searched
    ``keywords`` that some task of ``filters`` asks for, and the counts of each
    category. A session is aggregated by category first, so a very long one is
    spread over tasks."""
    asked = filters.agg(F.array_distinct(F.flatten(F.collect_list("f_keywords"))).alias("asked"))  # one row
    roles = F.array(*[F.struct(digit_id(c).alias("category_id"), F.lit(r).alias("role")) for r, c in CATEGORY_ROLES])
    rows = (
        actions.withColumn("ts", parse_strict_utc("action_time"))
        .crossJoin(F.broadcast(asked))
        .select(
            "date", "session_id", "user_id", "ts",
            F.array_intersect(F.split("search_keywords", ",", -1), "asked").alias("keywords"),
            F.posexplode_outer(F.filter(roles, lambda r: r["category_id"].isNotNull())).alias("nth", "as"),
        )
    )
    words = F.array_distinct(F.flatten(F.collect_set("keywords"))).alias("keywords")
    counts = [F.count_if(F.col("as.role") == r).alias(f"{r}_count") for r, _ in CATEGORY_ROLES]
    by_category = rows.groupBy("date", "session_id", "as.category_id").agg(
        F.min("user_id").alias("user_id"),
        F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("steps"),  # an action counts once, whatever its roles
        F.min("ts").alias("first"), F.max("ts").alias("last"), words, *counts,
    )
    category = F.struct("category_id", *[f"{r}_count" for r, _ in CATEGORY_ROLES])
    return by_category.groupBy("date", "session_id").agg(
        F.min("user_id").alias("user_id"), F.sum("steps").alias("steps"), F.min("first").alias("first"),
        F.max("last").alias("last"), words,
        F.collect_list(F.when(F.col("category_id").isNotNull(), category)).alias("categories"),
    )


def session_task_filters(tasks: DataFrame) -> DataFrame:
    """Typed filters from the text parameters of session tasks (see
    ``clicklens.plans.tasks.flatten_json_params``). A NULL filter column
    means the task does not filter on it. ``f_users`` tells whether any user
    profile filter is set, ``f_all`` whether the task keeps every session of
    its date range."""
    def choices(c: str) -> Column:
        return F.split(F.col(c), ",", -1)

    lo, hi = F.col("start_age").try_cast("int"), F.col("end_age").try_cast("int")
    both = lo.isNotNull() & hi.isNotNull()
    users = both | F.col("professionals").isNotNull() | F.col("cities").isNotNull() | F.col("sex").isNotNull()
    return tasks.select(
        "task_id",
        "start_date",
        "end_date",
        choices("keywords").alias("f_keywords"),
        F.filter(F.transform(choices("category_ids"), digit_id), lambda x: x.isNotNull()).alias("f_categories"),
        F.when(both, lo).alias("f_age_lo"),
        F.when(both, hi).alias("f_age_hi"),
        choices("professionals").alias("f_professions"),
        choices("cities").alias("f_cities"),
        F.col("sex").alias("f_sex"),
        users.alias("f_users"),
        (~users & F.col("keywords").isNull() & F.col("category_ids").isNull()).alias("f_all"),
    )


def task_session_filter(
    rows: DataFrame, users: DataFrame, filters: DataFrame, user_filters: bool = True, tasks_at_most: int | None = None
) -> DataFrame:
    """Kept sessions of every task: ``task_id``, ``session_id``, ``user_id``,
    ``step_length`` and ``visit_length``.

    ``rows`` are the rows of ``session_days`` paired with their tasks (with the
    columns of ``filters``). One aggregate per (task, session) joins a session's
    days and tells whether a searched keyword or a clicked category matches.
    Sessions of tasks with user filters then look up their user's profile; a
    missing profile fails every user filter. Those of other tasks pass the same
    join unmatched, so the log is aggregated once for both.
    ``user_filters=False`` leaves the profile join out when no task needs it;
    ``tasks_at_most`` bounds the rows of ``filters`` when known, so it is broadcast
    uncounted."""
    clicked = F.exists("categories", lambda c: (c["click_count"] > 0) & F.array_contains("f_categories", c["category_id"]))
    seconds = F.unix_seconds(F.max("last")) - F.unix_seconds(F.min("first"))
    sessions = rows.groupBy("task_id", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.bool_or(F.coalesce(F.arrays_overlap("keywords", "f_keywords"), F.lit(False))).alias("kw_hit"),
        F.bool_or(F.coalesce(clicked, F.lit(False))).alias("cat_hit"),
        F.sum("steps").alias("step_length"),
        F.coalesce(seconds, F.lit(0)).cast("bigint").alias("visit_length"),
    )
    per_task = filters.drop("start_date", "end_date")
    sessions = join_dimension(sessions, per_task, "task_id", "inner", rows_at_most=tasks_at_most).where(
        (F.col("f_keywords").isNull() | F.col("kw_hit")) & (F.col("f_categories").isNull() | F.col("cat_hit"))
    )
    out = ["task_id", "session_id", "user_id", "step_length", "visit_length"]
    if not user_filters:
        return sessions.select(*out)

    profiles = users.select(F.col("user_id").alias("profile_id"), "age", "professional", "city", "sex")
    checked = join_dimension(sessions, profiles, F.col("f_users") & (F.col("user_id") == F.col("profile_id")), "left")
    def passes(param: str, test: Column) -> Column:
        return F.col(param).isNull() | F.coalesce(test, F.lit(False))

    ok = (
        passes("f_age_lo", F.col("age").between(F.col("f_age_lo"), F.col("f_age_hi")))
        & passes("f_professions", F.array_contains("f_professions", F.col("professional")))
        & passes("f_cities", F.array_contains("f_cities", F.col("city")))
        & passes("f_sex", F.col("sex") == F.col("f_sex"))
    )
    return checked.where(ok).select(*out)


def task_top_categories(days: DataFrame, task_days: DataFrame, rows: DataFrame, kept: DataFrame, n: int = 10) -> DataFrame:
    """Per task, the ``n`` top categories over the days of its kept sessions.

    ``rows`` are the ``days`` paired with ``task_days``. Tasks that keep every
    session take each day's totals, a row per day and category. The per-task
    cut is a window rank that Spark limits per partition before the shuffle."""
    names = [f"{r}_count" for r, _ in CATEGORY_ROLES]
    sums = [F.sum(c).alias(c) for c in names]
    totals = days.select("date", F.inline("categories")).groupBy("date", "category_id").agg(*sums)
    every = totals.join(task_days.where("f_all"), "date").select("task_id", "category_id", *names)
    chosen = rows.where("NOT f_all").join(kept.select("task_id", "session_id"), ["task_id", "session_id"], "left_semi")
    chosen = chosen.select("task_id", F.inline("categories"))
    counts = every.unionByName(chosen).groupBy("task_id", "category_id").agg(*sums)
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    w = Window.partitionBy("task_id").orderBy(*order)
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("task_id", "rank", "category_id", "click_count", "order_count", "pay_count")
    )


def task_length_shares(lengths: DataFrame, task_ids: DataFrame, tasks_at_most: int | None = None) -> DataFrame:
    """Per task, sessions in every visit-length and step-length bucket and
    their share of the task's kept sessions (NULL when it keeps none). One
    aggregate per task counts all buckets; tasks without kept sessions still
    get every bucket, with 0 sessions. The per-task counts, one row per task,
    are broadcast to the task list (uncounted when ``tasks_at_most`` bounds
    it)."""
    kinds = [
        ("visit_length", "visit_length", VISIT_BUCKETS, False),
        ("step_length", "step_length", STEP_BUCKETS, True),
    ]
    counts, parts = [], []
    for kind, col, buckets, inclusive_hi in kinds:
        x = F.col(col)
        for label, lo, hi in buckets:
            cond = x >= lo
            if hi is not None:
                cond = cond & ((x <= hi) if inclusive_hi else (x < hi))
            name = f"b{len(counts)}"
            counts.append(F.count_if(cond).alias(name))
            parts.append((kind, label, name))
    agg = lengths.groupBy("task_id").agg(F.count(F.lit(1)).alias("total"), *counts)
    full = join_dimension(task_ids.select("task_id"), agg, "task_id", "left", rows_at_most=tasks_at_most)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(kind).alias("kind"),
                    F.lit(label).alias("bucket"),
                    F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("sessions"),
                )
                for kind, label, name in parts
            ]
        )
    ).alias("s")
    return full.select("task_id", "total", stack).select(
        "task_id",
        "s.kind",
        "s.bucket",
        "s.sessions",
        F.try_divide(F.col("s.sessions").cast("double"), F.col("total").cast("double")).alias("ratio"),
    )
