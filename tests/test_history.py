"""The history of customers: each extract can be read back as of its day."""

from __future__ import annotations

import datetime as dt

import pytest

from kontor.plans.history import customers_on, start_customer_history, track_customers
from kontor.plans.layers import Layers

SCHEMA = "customer_id long, company_name string, contact_name string, city string, country string, division_id long, phone string"


def _extract(spark, *states):
    """Made-up customers: (id, city, division)."""
    return spark.createDataFrame([(i, "Firm", None, city, "Peru", division, "1") for i, city, division in states], SCHEMA)


def test_every_extract_can_be_read_back(spark, scratch):
    layers, days = Layers(spark, scratch, prefix="h1_"), [dt.date(2011 + k, 1, 1) for k in range(4)]
    extracts = [_extract(spark, (1, "Lima", 1), (2, None, 1), (3, "Cusco", 1)), _extract(spark, (1, "lima", 1), (2, None, 1), (2, None, 1)),
                _extract(spark, (1, "lima", 1), (3, "Cusco", 1)), _extract(spark)]
    start_customer_history(layers)
    for day, extract in zip(days, extracts):
        first = sorted(map(str, track_customers(extract, day, layers).collect()))
        assert sorted(map(str, track_customers(extract, day, layers).collect())) == first  # again: no change
    history = layers.table("processed", "customer_history")
    for day, extract in zip(days, extracts):
        want = {tuple(r)[:6] for r in extract.collect()}
        got = [tuple(r) for r in customers_on(history, day).collect()]
        assert set(got) == want and len(got) == len(want)
    spans = sorted((r.customer_id, r.valid_from.year, r.valid_to.year) for r in history.collect())
    assert spans == [(1, 2011, 2012), (1, 2012, 2014), (2, 2011, 2013), (3, 2011, 2012), (3, 2013, 2014)]
    with pytest.raises(ValueError):
        track_customers(extracts[0], days[0], layers)


def test_a_corrected_extract_replaces_that_of_its_day(spark, scratch):
    layers, day = Layers(spark, scratch, prefix="h2_"), dt.date(2012, 1, 1)
    start_customer_history(layers)
    track_customers(_extract(spark, (1, "Lima", 1), (2, "Lima", 1)), dt.date(2011, 1, 1), layers)
    track_customers(_extract(spark, (1, "Wrong", 1)), day, layers)
    rows = track_customers(_extract(spark, (1, "Lima", 1), (2, "Lima", 2)), day, layers).collect()
    assert sorted((r.customer_id, r.division_id, r.valid_from.year, r.valid_to and r.valid_to.year) for r in rows) == [(1, 1, 2011, None), (2, 1, 2011, 2012), (2, 2, 2012, None)]
