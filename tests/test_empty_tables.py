"""Test that empty inputs produce empty results, including for model-fitting, iterative and streaming queries."""

import pytest
from haunts.queries import models, streams, venues

QUERIES = [
    venues.nearest_venues,
    venues.venue_districts,
    models.local_recommendations,
    models.new_user_fold_in,
    models.revisit_model,
    models.profile_segments,
    streams.stream_distinct_checkins,
    streams.stream_outings,
    streams.stream_friend_meetings,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
