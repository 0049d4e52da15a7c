"""A hand-checkable set of raw tables, written as Parquet extracts for the jobs."""

from __future__ import annotations

import os
from decimal import Decimal as D

from kontor.schemas import RAW_TABLES

PRODUCTS = [
    # ProductID, ProductName, SupplierID, CategoryID, QuantityPerUnit, UnitCost, UnitPrice,
    # UnitsInStock, UnitsOnOrder
    (1, "Cotton Shirt", 1, 1, 1, D("6.00"), D("10.00"), 5, 2),
    (2, "Wool Coat", 1, 2, 1, D("20.00"), D("30.00"), 400, 0),
]
HEADERS = [
    # OrderID, OrderDate, CustomerID, EmployeeID, ShipperID, Freight
    (101, "15/01/2010", 1, 1, 1, 1.0),
    (102, "10/09/2010", 1, 1, 1, 1.0),
    (103, "20/02/2011", 1, 1, 1, 1.0),
    (104, "31/01/2010", 2, 1, 1, 1.0),
    (105, "01/08/2011", 2, 1, 1, 1.0),
    (106, "05/03/2011", 3, 1, 1, 1.0),
]
LINES = [
    # OrderID, LineNO, ProductID, Quantity, UnitPrice, Discount
    (101, 1, 1, 2, D("10.000"), D("0")),
    (101, 2, 2, 1, D("30.000"), D("0")),
    (102, 1, 1, 2, D("10.000"), D("0")),
    (103, 1, 1, 10, D("10.000"), D("0")),
    (104, 1, 2, 4, D("30.000"), D("0")),
    (105, 1, 2, 2, D("30.000"), D("0")),
    (106, 1, 1, 1, D("10.005"), D("0")),
    (106, 2, 1, 1, D("10.015"), D("0")),
]
CUSTOMERS = [
    # CustomerID, CompanyName, ContactName, City, Country, DivisionID, then five dropped columns
    (1, "Alpha Moda", "A", "Split", "Croatia", 1, None, None, None, None, None),
    (2, "Beta Tekstil", "B", "Graz", "Austria", 1, None, None, None, None, None),
    (3, "Gamma Style", "C", "Pula", "Croatia", 2, None, None, None, None, None),
]
CATEGORIES = [(1, "Shirts", None), (2, "Coats", None)]
DIVISIONS = [(1, "Central Europe"), (2, "Southern Europe")]
SHIPPERS = [(1, "Parcel Ring")]
SHIPPING = [(101, 1, 1, 1, 1, 1, "20/01/2010")]


def write_tables(spark, folder: str, **overrides) -> str:
    """Write the golden tables (or overrides) as ``<folder>/<table>.parquet``."""
    rows = {"product": PRODUCTS, "order_headers": HEADERS, "order_lines": LINES,
            "customers": CUSTOMERS, "category": CATEGORIES, "division": DIVISIONS,
            "shipper": SHIPPERS, "shipping": SHIPPING}
    rows.update(overrides)
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_TABLES[name].schema).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
