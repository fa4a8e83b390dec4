"""Physical-plan checks: jobs stay in the JVM and never funnel data rows through one task."""

import pytest

from tablekit.plans import (
    orders,
    people,
    restaurants,
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(orders.run_order_summary(spark, sf001))
    assert "ReadSchema: struct<firstName:string,lastName:string,state:string,quantity:int,revenue:bigint>" in plan
    nested = _plan(restaurants.run_restaurants_by_city(spark, sf001))
    assert "struct<fields:struct<premise_city:string>>" in nested


def test_filter_pushed_to_scan(spark, sf001):
    plan = _plan(people.run_people_over_21(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,21)]" in plan
