"""Which customers will order again soon, learned from how customers like them behaved before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Orders of so many days before a period tell how often a customer buys.
HISTORY_DAYS = 730
#: A group's own share counts as much as that of the wider group once it has so many customers.
PRIOR_CUSTOMERS = 10


def customer_reorder_chance(headers: DataFrame, as_of: dt.date = dt.date(2012, 7, 1), days: int = 90, periods: int = 4) -> DataFrame:
    """Chance of each customer with an order before ``as_of`` to order within ``days`` from then.

    It is the share that ordered again among customers who had bought as often and as recently at
    the start of one of the ``periods`` before ``as_of``.  Small groups lean on all customers who
    bought as often, and these on everyone.  Orders from ``as_of`` on only decide ``reordered``.
    Without any earlier period to learn from, the chance is one half.
    """
    day, states = F.col("order_date"), []
    for period in range(periods + 1):
        start = as_of - dt.timedelta(days=days * period)
        before = day < F.lit(start)
        states.append(F.struct(
            F.lit(period).alias("period"),
            F.count_if(before & (day >= F.lit(start - dt.timedelta(days=HISTORY_DAYS)))).alias("orders"),
            F.date_diff(F.lit(start), F.max(F.when(before, day))).alias("idle_days"),
            F.max(~before & (day < F.lit(start + dt.timedelta(days=days)))).alias("reordered")))
    dated = headers.where("customer_id is not null and order_date is not null").select("customer_id", "order_date")
    seen = dated.groupBy("customer_id").agg(F.array(*states).alias("states")).select("customer_id", F.inline("states")).where("idle_days is not null")
    alike = seen.withColumns({"often": F.floor(F.log2(F.col("orders") + 1) * 2), "idle": F.floor(F.log2(F.col("idle_days") / 30 + 1))})

    past = F.col("period") > 0
    groups = alike.groupBy("often", "idle").agg(F.count_if(past & F.col("reordered")).alias("again"), F.count_if(past).alias("n"))
    everyone, as_often = Window.partitionBy(F.lit(0)), Window.partitionBy("often")
    share = (F.sum("again").over(everyone) + 1) / (F.sum("n").over(everyone) + 2)
    for again, n in ((F.sum("again").over(as_often), F.sum("n").over(as_often)), (F.col("again"), F.col("n"))):
        share = (again + share * PRIOR_CUSTOMERS) / (n + PRIOR_CUSTOMERS)
    # both keys are logarithms, so there are at most some hundred groups, whatever the number of customers
    chances = F.broadcast(groups.select("often", "idle", share.alias("chance")))
    return alike.where(~past).join(chances, ["often", "idle"]).select("customer_id", "chance", "reordered")
