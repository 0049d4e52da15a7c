"""Table descriptions: raw extract schemas, processed names and keys.

One description per table drives reading, renaming, de-duplication and
registration, so ingestion, catalog registration and the marts agree on
every column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Money types of the raw extracts.
COST_TYPE = T.DecimalType(12, 2)      # product cost and list price
LINE_PRICE_TYPE = T.DecimalType(18, 8)  # sale price of an order line
DISCOUNT_TYPE = T.DecimalType(12, 11)   # fraction 0..1
MEASURE_TYPE = T.DecimalType(18, 2)   # derived product money measures
SUM2_TYPE = T.DecimalType(38, 2)      # totals of two-place money
SUM8_TYPE = T.DecimalType(38, 8)      # totals of line sales
NARROW_TYPE = T.DecimalType(6, 2)     # the source system's product money type

DAY_FIRST_FORMAT = "dd/MM/yyyy"        # date text in the extracts


@dataclass(frozen=True)
class TableSpec:
    """How one raw extract is read, keyed and renamed."""

    name: str
    schema: T.StructType
    renames: dict[str, str]
    key: tuple[str, ...] | None
    key_unique: bool = False
    keep: tuple[str, ...] | None = None
    date_columns: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()

CATEGORY = TableSpec(
    "category",
    _schema(("CategoryID", L), ("CategoryName", S), ("Description", S)),
    {"CategoryID": "category_id", "CategoryName": "category_name",
     "Description": "description"},
    key=("CategoryID",), key_unique=True)

DIVISION = TableSpec(
    "division",
    _schema(("DivisionID", L), ("DivisionName", S)),
    {"DivisionID": "division_id", "DivisionName": "division_name"},
    key=("DivisionID",), key_unique=True)

SHIPPER = TableSpec(
    "shipper",
    _schema(("ShipperID", L), ("CompanyName", S)),
    {"ShipperID": "shipper_id", "CompanyName": "company_shipper"},
    key=("ShipperID",), key_unique=True)

PRODUCT = TableSpec(
    "product",
    _schema(("ProductID", L), ("ProductName", S), ("SupplierID", L), ("CategoryID", L),
            ("QuantityPerUnit", I), ("UnitCost", COST_TYPE), ("UnitPrice", COST_TYPE),
            ("UnitsInStock", I), ("UnitsOnOrder", I)),
    {"ProductID": "product_id", "ProductName": "product_name", "SupplierID": "supplier_id",
     "CategoryID": "category_id", "QuantityPerUnit": "qty_per_unit",
     "UnitCost": "unit_cost", "UnitPrice": "list_price",
     "UnitsInStock": "units_in_stock", "UnitsOnOrder": "units_on_order"},
    key=("ProductID",), key_unique=True)

CUSTOMERS = TableSpec(
    "customers",
    _schema(("CustomerID", L), ("CompanyName", S), ("ContactName", S), ("City", S),
            ("Country", S), ("DivisionID", L), ("Address", S), ("Fax", S), ("Phone", S),
            ("PostalCode", S), ("StateProvince", S)),
    {"CustomerID": "customer_id", "CompanyName": "company_name",
     "ContactName": "contact_name", "City": "city", "Country": "country",
     "DivisionID": "division_id"},
    key=("CustomerID",),
    keep=("CustomerID", "CompanyName", "ContactName", "City", "Country", "DivisionID"))

ORDER_HEADERS = TableSpec(
    "order_headers",
    _schema(("OrderID", L), ("OrderDate", S), ("CustomerID", L), ("EmployeeID", L),
            ("ShipperID", L), ("Freight", D)),
    {"OrderID": "order_id", "CustomerID": "customer_id", "EmployeeID": "employee_id",
     "ShipperID": "shipper_id", "Freight": "freight"},
    key=("OrderID",),
    date_columns={"OrderDate": "order_date"})

ORDER_LINES = TableSpec(
    "order_lines",
    _schema(("OrderID", L), ("LineNO", I), ("ProductID", L), ("Quantity", I),
            ("UnitPrice", LINE_PRICE_TYPE), ("Discount", DISCOUNT_TYPE)),
    {"OrderID": "order_id", "LineNO": "line_no", "ProductID": "product_id",
     "Quantity": "quantity", "UnitPrice": "sale_price", "Discount": "discount"},
    key=("OrderID", "LineNO"))

SHIPPING = TableSpec(
    "shipping",
    _schema(("OrderID", L), ("LineNO", I), ("ShipperID", L), ("CustomerID", L),
            ("ProductID", L), ("EmployeeID", L), ("ShipmentDate", S)),
    {"OrderID": "order_id", "LineNO": "line_no", "ShipperID": "shipper_id",
     "CustomerID": "customer_id", "ProductID": "product_id", "EmployeeID": "employee_id"},
    key=None,
    date_columns={"ShipmentDate": "shipping_date"})

#: The eight raw extracts, in load order (lookups first, facts last).
RAW_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (CATEGORY, DIVISION, SHIPPER, PRODUCT, CUSTOMERS,
                 ORDER_HEADERS, ORDER_LINES, SHIPPING)
}
