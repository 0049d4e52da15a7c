"""The sales cube, products bought together and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontor import jobs
from kontor.plans.dashboard import SALES_KPI_CUBE_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cube_equals_counting_distinct_lines(spark, folder, request):
    folder = request.getfixturevalue(folder)
    cube = jobs.sales_kpi_cube(spark, folder)
    assert_same(cube, SALES_KPI_CUBE_SQL, folder)
    totals = cube.groupBy("grouped_by").agg(F.sum("sales").alias("sales")).collect()
    assert len(totals) == 16 and len({r.sales for r in totals}) == 1


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_forecast_beats_repeating_last_year(spark, folder, request):
    folder = request.getfixturevalue(folder)
    for start in (dt.date(2011, 1, 1), dt.date(2012, 1, 1)):
        new = jobs.category_demand_forecast(spark, folder, start).toPandas()
        old = jobs.category_demand_forecast(spark, folder, start.replace(year=start.year - 1)).toPandas()
        assert (new.groupby(new.category_id.fillna(-1)).size() == 12).all() and (new.forecast >= 0).all()
        old["month"] = [d.replace(year=d.year + 1) for d in old.month]
        both = new.merge(old, on=["category_id", "month"], how="left", suffixes=("", "_old"))
        assert (both.forecast - both.actual).abs().sum() <= (both.actual_old.fillna(0) - both.actual).abs().sum()
