"""Play-log jobs against their expected-result SQL, on the small tables and on the
copy with nulls, NaN ratings, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from playlytics.plans import plays
from tests.compare import assert_same_rows

CASES = [
    (plays.rated_plays, plays.RATED_PLAYS_SQL),
    (plays.fill_missing_ratings, plays.FILL_MISSING_RATINGS_SQL),
    (plays.training_ratings, plays.TRAINING_RATINGS_SQL),
    (plays.user_rating_totals, plays.USER_RATING_TOTALS_SQL),
    (plays.active_raters, plays.ACTIVE_RATERS_SQL),
    (plays.user_average_ratings, plays.USER_AVERAGE_RATINGS_SQL),
    (plays.top_rating_user, plays.TOP_RATING_USER_SQL),
    (plays.top_rating_user_lexicographic, plays.TOP_RATING_USER_LEXICOGRAPHIC_SQL),
    (plays.top_rating_users_leaderboard, plays.TOP_RATING_USERS_LEADERBOARD_SQL),
    (plays.song_average_ratings, plays.SONG_AVERAGE_RATINGS_SQL),
    (plays.song_play_counts, plays.SONG_PLAY_COUNTS_SQL),
    (plays.max_play_count, plays.MAX_PLAY_COUNT_SQL),
    (plays.most_played_songs, plays.MOST_PLAYED_SONGS_SQL),
    (plays.most_played_songs_per_user, plays.MOST_PLAYED_SONGS_PER_USER_SQL),
    (plays.repeated_play_pairs, plays.REPEATED_PLAY_PAIRS_SQL),
    (plays.play_log_summary, plays.PLAY_LOG_SUMMARY_SQL),
    (plays.rating_histogram, plays.RATING_HISTOGRAM_SQL),
    (plays.preview_plays, plays.PREVIEW_PLAYS_SQL),
    (plays.listener_activity_profile, plays.LISTENER_ACTIVITY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def _plays(spark, rows):
    return spark.createDataFrame(rows, "user_id int, song_id int, rating double")


def test_nan_rating_ranks_first(spark):
    from playlytics.operators import ratings

    # A made-up listener with one NaN rating among ten.
    rows = [(5, i, 9.0) for i in range(10)] + [(6, i, 1.0) for i in range(9)] + [(6, 99, float("nan"))]
    top = ratings.top_rating_user(_plays(spark, rows)).first()
    assert top.user_id == 6 and top.avg_rating != top.avg_rating
