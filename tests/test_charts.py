"""Play counts and charts against plain counting, on made-up plays with ties and unknown ids."""

import random
from collections import Counter

import pytest

from changeflow.plans import charts


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    plays = [(int(rng.paretovariate(0.7)) % 30, rng.randrange(12)) for _ in range(900)]
    songs = [(i, f"name {i}", f"artist {i % 4}", "rock" if i % 3 else "jazz") for i in range(28)]  # 28 and 29 are unknown
    listeners = [(u, "FR" if u % 2 else "DE") for u in range(10)]  # 10 and 11 are unknown
    return plays, songs, listeners, (
        spark.createDataFrame(plays, "song_id long, user_id long"),
        spark.createDataFrame(songs, "song_id long, name string, artist string, genre string"),
        spark.createDataFrame(listeners, "user_id long, country string"))


def rows(df):
    return {tuple(r) for r in df.collect()}


def top(counts):
    """(group, rank, song, plays) of the five highest of each group, ties to the smaller song."""
    out = set()
    for group in {g for g, _ in counts}:
        own = sorted((-n, s) for (g, s), n in counts.items() if g == group)[:charts.TOP_N]
        out |= {(group, i, s, -n) for i, (n, s) in enumerate(own, 1)}
    return out


def test_counts_and_charts(tables):
    plays, songs, listeners, (p, s, u) = tables
    genre, country = {x[0]: x[3] for x in songs}, dict(listeners)
    by_song = Counter(a for a, _ in plays)
    by_country = Counter((country[b], a) for a, b in plays if b in country)
    by_genre = Counter((genre[a], a) for a, _ in plays if a in genre)
    assert rows(charts.plays_by_song(p)) == set(by_song.items())
    assert rows(charts.plays_by_country(p, u)) == {(*k, n) for k, n in by_country.items()}
    assert rows(charts.plays_by_genre(p, s)) == {(*k, n) for k, n in by_genre.items()}
    assert rows(charts.top_songs_by_genre(p, s)) == top(by_genre)
    assert rows(charts.top_songs_by_country(p, s, u)) == top({k: n for k, n in by_country.items() if k[1] in genre})
    overall = {(i, a, n) for _, i, a, n in top({("all", a): n for a, n in by_song.items() if a in genre})}
    assert {r[:3] for r in rows(charts.top_songs_overall(p, s))} == overall


def test_distinct_listeners_are_close(tables):
    plays, *_, (p, _, _) = tables
    want = Counter(a for a, _ in set(plays))
    assert rows(charts.distinct_listeners_per_song_approx(p)) == set(want.items())


def test_sketches_of_songs_with_few_listeners_are_small(spark):
    plays = spark.range(40_000).selectExpr("id DIV 2 AS song_id", "id AS user_id").union(
        spark.range(60_000).selectExpr("-1L", "id % 30000")).union(spark.sql("SELECT -2L, CAST(null AS BIGINT)"))
    got = charts.distinct_listeners_per_song_approx(plays)
    assert got.where("song_id >= 0 AND n_listeners = 2").count() == 20_000
    few = {r.song_id: r.n_listeners for r in got.where("song_id < 0").collect()}
    assert few[-2] == 0 and abs(few[-1] - 30_000) < 1500
    # This sketch grows with the listeners; others take all of their memory for the first one.
    assert "hll_sketch_agg" in got._jdf.queryExecution().toString()
