"""Customers of one company, against merging groups one record at a time."""

from __future__ import annotations

import re

import pytest

from kontor import jobs
from kontor.plans.companies import unify_customers

SCHEMA = "CustomerID long, CompanyName string, Country string, Phone string"


def _merged(rows) -> dict[int, tuple[int, int]]:
    company, holder = {r.CustomerID: r.CustomerID for r in rows}, {}
    for r in rows:
        name, country = ("".join((t or "").split()).lower() for t in (r.CompanyName, r.Country))
        for key in ((name, country) if name and country else None, re.sub("[^0-9]", "", r.Phone or "") or None):
            if key is not None:
                a, b = company[r.CustomerID], company[holder.setdefault(key, r.CustomerID)]
                company = {c: min(a, b) if own in (a, b) else own for c, own in company.items()}
    sizes = list(company.values())
    return {c: (own, sizes.count(own)) for c, own in company.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_equals_merging_one_by_one(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = jobs.unify_customers(spark, folder).collect()
    want = _merged(jobs.tables(spark, folder).raw("customers").collect())
    assert {r.customer_id: (r.company_id, r.company_size) for r in got} == want and len(got) == len(want)


def test_chains_blanks_and_namesakes(spark):
    """Made-up companies: 1 and 2 share name and country, 2 and 3 a phone; the others agree with nobody."""
    rows = [(1, "Blue  Fox", "Peru", None), (2, "blueFOX ", " peru", "+51 (1) 23"), (3, "Other", "Chile", "5 1 1 2 3"), (3, "Other", "Chile", "5 1 1 2 3"),
            (4, "Blue Fox", "Chile", "-"), (5, " ", "Peru", "()"), (6, "", "Peru", None), (7, None, None, ""), (8, "Blue Fox", None, None)]
    got = {r.customer_id: (r.company_id, r.company_size) for r in unify_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)} | {i: (i, 1) for i in range(4, 9)}
    assert unify_customers(spark.createDataFrame([], SCHEMA)).count() == 0
