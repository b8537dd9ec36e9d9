"""Each job compared with the SQL beside it, over the smallest table set."""

import pytest

from clicklens.plans import ads, cleaning, sessions
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(small_root):
    return duck(small_root)


def test_approximate_counts_within_tolerance(spark, mid_root):
    con = duck(mid_root)
    exact = {r[0]: r[1] for r in con.sql(cleaning.APPROX_DAILY_VISITORS_SQL).fetchall()}
    for r in cleaning.approx_daily_visitors(spark, mid_root).collect():
        assert abs(r.visitors - exact[r.date]) <= 0.05 * exact[r.date]
    exact = {(r[0], r[1]): r[2] for r in con.sql(ads.APPROX_AD_REACH_SQL).fetchall()}
    got = {(r.click_date, r.ad_id): r.reach for r in ads.approx_ad_reach(spark, mid_root).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        e = exact[k]
        assert abs(v - e) <= (1 if e < 20 else 0.05 * e)
