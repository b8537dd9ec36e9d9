"""Hand-worked cases for suggestions, the word index and the funnel."""

from clicklens.operators import audience, graph


def test_suggestions_do_not_depend_on_buckets(spark):
    edges = spark.createDataFrame(
        [(f"u{i}", "star") for i in range(20)] + [("star", "x"), ("star", "u3"), ("u3", "x")], "owner string, friend string"
    )
    whole = {tuple(r) for r in graph.friend_suggestions(edges).collect()}
    assert ("u1", 1, "u3", 1) in whole and ("u1", 2, "x", 1) in whole
    assert not any(user == "u3" for user, *_ in whole)  # lists x, and star's only other friend is u3
    assert {tuple(r) for r in graph.friend_suggestions(edges, cell_owners=2).collect()} == whole


def test_payment_counts_only_after_an_order_after_a_click(spark):
    rows = [
        (1, "2026-11-01 10:00:00", None, "7", None),
        (1, "2026-11-01 10:01:00", "7", None, None),
        (1, "2026-11-01 10:02:00", None, None, "07"),
        (2, "2026-11-01 10:00:00", "7", "7", "7"),
    ]
    schema = "session_id long, action_time string, click_category_id string, order_category_id string, pay_category_id string"
    found = audience.category_funnel(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(7, 2, 1, 1, 0.5, 1.0)]
