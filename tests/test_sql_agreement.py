"""Each job against an independent DuckDB statement of its answer, on regular and odd tables."""

import pytest

from tablekit.plans import  shipments
from tests.oracle import assert_matches_sql


from tablekit.plans import documents, restaurants, weather

MORE_CASES = [
    (restaurants.run_normalize_flat_restaurants, restaurants.NORMALIZE_FLAT_RESTAURANTS_SQL),
    (restaurants.run_normalize_nested_restaurants, restaurants.NORMALIZE_NESTED_RESTAURANTS_SQL),
    (restaurants.run_merge_restaurant_feeds, restaurants.MERGE_RESTAURANT_FEEDS_SQL),
    (restaurants.run_restaurant_counts_by_type, restaurants.RESTAURANT_COUNTS_BY_TYPE_SQL),
    (restaurants.run_restaurants_by_city, restaurants.RESTAURANTS_BY_CITY_SQL),
    (restaurants.run_deduplicated_restaurants, restaurants.DEDUPLICATED_RESTAURANTS_SQL),
    (restaurants.run_restaurants_open_per_year, restaurants.RESTAURANTS_OPEN_PER_YEAR_SQL),
    (weather.run_score_weather_tree, weather.SCORE_WEATHER_TREE_SQL),
    (weather.run_weather_prediction_counts, weather.WEATHER_PREDICTION_COUNTS_SQL),
    (weather.run_split_train_test, weather.SPLIT_TRAIN_TEST_SQL),
    (documents.run_line_counts, documents.LINE_COUNTS_SQL),
    (shipments.run_author_sales, shipments.AUTHOR_SALES_SQL),
    (shipments.run_titles_shipped_together, shipments.TITLES_SHIPPED_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[j.__name__ for j, _ in MORE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_more_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)
