import pytest
from pyspark.sql import functions as F

from tablekit.plans import orders
from tests.oracle import assert_matches_sql, duckdb_frame

SQL_CHECKED = [
    (orders.run_order_summary, orders.ORDER_SUMMARY_SQL),
    (orders.run_order_summary_sql, orders.ORDER_SUMMARY_SQL),
    (orders.run_orders_per_state, orders.ORDERS_PER_STATE_SQL),
    (orders.run_distinct_customers, orders.DISTINCT_CUSTOMERS_SQL),
    (orders.run_customers_in_several_states, orders.CUSTOMERS_IN_SEVERAL_STATES_SQL),
    (orders.run_top_customers_by_revenue, orders.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (orders.run_monthly_revenue_per_state, orders.MONTHLY_REVENUE_PER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_summary_on_small_rows(spark):
    # Order lines made up for the test.
    rows = [
        ("Ann", "Lee", "QX", 3, 400, 1),
        ("Ann", "Lee", "QX", None, 20, 2),
        ("Ann", "Lee", "QX", 3, 400, 1),  # repeated row counts twice
        ("ann", "Lee", "QX", 1, None, 3),  # case makes another customer
        ("Ann", "Lee", None, 2, -5, 4),  # null state is its own group; negative revenue kept
        ("Bo", " Ng", "PD", None, 2**40, 5),  # revenue beyond 32 bits
    ]
    df = spark.createDataFrame(rows, "firstName string, lastName string, state string, quantity int, revenue long, timestamp long")
    got = {(r.firstName, r.lastName, r.state): r for r in orders.order_summary(df).collect()}
    assert got[("Ann", "Lee", "QX")].total_quantity == 6
    assert got[("Ann", "Lee", "QX")].total_revenue == 820
    assert got[("Ann", "Lee", "QX")].avg_revenue == pytest.approx(820 / 3)
    assert got[("ann", "Lee", "QX")].total_revenue is None
    assert got[("ann", "Lee", "QX")].avg_revenue is None
    assert got[("Ann", "Lee", None)].total_revenue == -5
    assert got[("Bo", " Ng", "PD")].total_quantity is None
    assert got[("Bo", " Ng", "PD")].total_revenue == 2**40
    several = orders.customers_in_several_states(df).collect()
    assert [(r.firstName, r.lastName, r.n_states) for r in several] == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_bound(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.state: r.est_customers for r in orders.run_approx_distinct_customers_per_state(spark, tables).collect()}
    exact = duckdb_frame(tables, orders.EXACT_DISTINCT_CUSTOMERS_PER_STATE_SQL)
    assert len(got) == len(exact)
    for state, n in zip(exact.state, exact.exact_customers):
        key = None if state is None or state != state else state
        est = got[key]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (state, est, n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_bound(spark, request, folder):
    import math

    tables = request.getfixturevalue(folder)
    # Spread the rows so that several salted sketches are merged per state.
    got = orders.approx_revenue_quantiles_per_state(orders.read_orders(spark, tables).repartition(13)).collect()
    values = (
        orders.read_orders(spark, tables)
        .where(F.col("revenue").isNotNull())
        .groupBy("state")
        .agg(F.sort_array(F.collect_list("revenue")).alias("v"))
        .collect()
    )
    by_state = {r.state: r.v for r in values}
    assert len(got) == len(by_state)
    for row in got:
        v = by_state[row.state]
        n = len(v)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (row.state, q, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (row.state, q, est)


def test_distinct_raters_within_bound(spark, sf001):
    from tablekit.plans import ratings

    got = {r.movieId: r.est_users for r in ratings.run_approx_distinct_raters_per_movie(spark, sf001).collect()}
    exact = duckdb_frame(sf001, ratings.EXACT_DISTINCT_RATERS_PER_MOVIE_SQL)
    assert len(got) == len(exact)
    for movie, n in zip(exact.movieId, exact.exact_users):
        assert abs(got[int(movie)] - n) <= (1 if n < 20 else 0.05 * n)


def test_month_ignores_session_time_zone(spark):
    import datetime

    # Order lines made up for the test, one second either side of a UTC month boundary.
    df = spark.createDataFrame([("QX", 1, 5, 1580515199), ("QX", 1, 7, 1580515200)], "state string, quantity int, revenue long, timestamp long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((r.month, r.total_revenue) for r in orders.monthly_revenue_per_state(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 2020-01-31T23:59:59Z and 2020-02-01T00:00:00Z
    assert got == [(datetime.date(2020, 1, 1), 5), (datetime.date(2020, 2, 1), 7)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("chunk_rows", [1 << 20, 97])
def test_late_rows_match_stored_order(spark, request, folder, chunk_rows):
    from tablekit.operators.positional import running_max_before
    from tablekit.sources.files import table_path
    from tests.oracle import assert_matches_sql

    tables = request.getfixturevalue(folder)
    sql = orders.LATE_ORDER_ROWS_PER_STATE_SQL.format(orders=table_path(tables, "shop_orders"))
    if chunk_rows == 1 << 20:
        result = orders.run_late_order_rows_per_state(spark, tables)
    else:
        # Small pieces: many pieces per file split, the same answer.
        marked = running_max_before(orders.read_orders(spark, tables), "timestamp", "_latest_before", chunk_rows)
        delay = F.col("_latest_before") - F.col("timestamp")
        result = marked.groupBy("state").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(delay > 0).alias("late_rows"),
            F.max(F.when(delay > 0, delay)).alias("max_delay_seconds"),
        )
    assert_matches_sql(result, tables, sql)
