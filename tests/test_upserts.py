"""Delete-then-insert merges against a plain Python model."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadhouse.operators import dimensions

# Made-up community rows: few ids and names so that keys repeat, NULLs included.
ROW = st.tuples(st.sampled_from(["ramen", "Ramen", "tea", None]), st.sampled_from(["t5_1", "t5_2", "t5_3", None]))


def _model(target, delta):
    delta_ids = {i for _, i in delta if i is not None}
    kept = [r for r in target if r[1] is None or r[1] not in delta_ids]
    return Counter(kept + list(delta))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(ROW, max_size=8), delta=st.lists(ROW, max_size=5))
def test_upsert_subreddits_matches_model(spark, target, delta):
    schema = "subreddit string, subreddit_id string"
    got = dimensions.upsert_subreddits(spark.createDataFrame(target, schema), spark.createDataFrame(delta, schema))
    assert Counter(tuple(r) for r in got.collect()) == _model(target, delta)
    deleted = dimensions.delete_matching(spark.createDataFrame(target, schema), spark.createDataFrame(delta, schema),
                                         "subreddit_id")
    delta_ids = {i for _, i in delta if i is not None}
    assert Counter(tuple(r) for r in deleted.collect()) == Counter(
        r for r in target if r[1] is None or r[1] not in delta_ids)
