"""Similar movies and later likes against plain searches."""

import math
from collections import Counter, defaultdict

from tablekit.plans import similar_movies
from tablekit.plans.ratings import current_ratings, ratings_from_lines, read_rating_lines
from tablekit.session import stored


def test_similar_movies(spark, sf001, monkeypatch):
    monkeypatch.setattr(similar_movies, "PART", 50)
    ratings = stored(current_ratings(ratings_from_lines(read_rating_lines(spark, sf001))), "ratings")
    rows = [(r.userId, r.movieId, float(r.rating)) for r in ratings.collect()]
    length, users = defaultdict(float), defaultdict(list)
    for user, movie, rating in rows:
        length[movie] += rating * rating
        users[user].append((movie, rating))
    common, products = Counter(), defaultdict(float)
    for own in users.values():
        for a, x in own:
            for b, y in own:
                if a != b:
                    common[a, b] += 1
                    products[a, b] += x * y
    best = defaultdict(list)
    for (a, b), n in common.items():
        if n >= 5 and length[a] and length[b]:
            best[a].append((products[a, b] / math.sqrt(length[a] * length[b]), b))
    found = defaultdict(list)
    for r in similar_movies.similar_movies(ratings).collect():
        assert r.common_users == common[r.movieId, r.similarMovieId]
        found[r.movieId].append((r.rank, r.similarity))
    assert found.keys() == best.keys()
    for movie, own in best.items():
        top = sorted((s for s, _ in own), reverse=True)[:10]
        assert [rank for rank, _ in sorted(found[movie])] == list(range(1, len(top) + 1))
        assert all(abs(x - y) < 1e-9 for (_, x), y in zip(sorted(found[movie]), top))


def test_every_two_strips_of_movies_meet(spark, monkeypatch):
    """Made-up ratings in one strip and in many give the same movies, and rows of users are not joined."""
    rows = [(u, m, float((u * m) % 9 + 1) / 2) for u in range(60) for m in range(90) if (u * 7 + m * m) % 4]
    ratings = spark.createDataFrame(rows, "userId int, movieId int, rating float")
    whole = sorted(map(tuple, similar_movies.similar_movies(ratings).collect()))
    monkeypatch.setattr(similar_movies, "STRIP", 600)
    monkeypatch.setattr(similar_movies, "PRODUCTS", 500)
    cut = similar_movies.similar_movies(ratings)
    assert len(whole) == 900
    assert [(r[0], r[1], r[3]) for r in whole] == [(r[0], r[1], r[3]) for r in sorted(map(tuple, cut.collect()))]
    assert "userId" not in cut._jdf.queryExecution().optimizedPlan().toString()
