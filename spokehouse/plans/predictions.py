"""What customers will do, learned from what they and others did a year before.

A prediction for the time after a day uses only orders dated before it. What is learned comes from
the same view a year earlier, when the time after it is known already; that way seasons match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numeric import dec
from spokehouse.operators.versions import orders

# Every new customer is taken to have ordered this often again in this many years, until their own orders say otherwise.
PRIOR_ORDERS, PRIOR_YEARS = 0.3, 0.5


def _a_year_before(day: dt.date) -> dt.date:
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def _history(placed: DataFrame, cutoff: dt.date, until: dt.date) -> DataFrame:
    """Per customer with an order before ``cutoff``: their orders up to then, and what came from then to ``until``."""
    day = F.col("order_day")
    before, after = day < F.lit(cutoff), (day >= F.lit(cutoff)) & (day < F.lit(until))
    held = placed.where(day < F.lit(until)).groupBy("customer_id").agg(
        F.count_if(before).alias("n"),
        F.sum(F.when(before, F.col("total_due"))).alias("revenue"),
        F.datediff(F.lit(cutoff), F.min(F.when(before, day))).alias("known_days"),
        F.datediff(F.lit(cutoff), F.max(F.when(before, day))).alias("quiet_days"),
        F.count_if(before & (day >= F.lit(cutoff - dt.timedelta(days=365)))).alias("last_year"),
        F.count_if(after).alias("n_after"),
        F.coalesce(F.sum(F.when(after, F.col("total_due"))), F.lit(0)).cast(dec(29, 4)).alias("revenue_after"),
    )
    return held.where("n > 0")


def _orders_a_year() -> Column:
    """A customer's orders a year after the first, drawn towards the usual while they are few."""
    return (F.col("n") - 1 + PRIOR_ORDERS) / (F.col("known_days") / 365 + PRIOR_YEARS)


def customer_churn(order_headers: DataFrame, cutoff: dt.date, horizon_days: int = 180) -> DataFrame:
    """Whether each customer known at ``cutoff`` has no order in the days after it, and the chance of that seen from there.

    Logistic regression on how often, how long and how lately customers have ordered. If the year before has no
    customers who stayed, or none who left, the chance is the share of those who left (a half without any customers).
    """
    placed = orders(order_headers).select("customer_id", "order_day", "total_due")
    measures = {
        "log_orders": F.log1p("n"),
        "log_quiet": F.log1p("quiet_days"),
        "log_known": F.log1p("known_days"),
        "log_last_year": F.log1p("last_year"),
        "log_rate": F.log(_orders_a_year()),
    }
    vector = VectorAssembler(inputCols=list(measures), outputCol="features")

    def seen(day: dt.date) -> DataFrame:
        held = _history(placed, day, day + dt.timedelta(days=horizon_days))
        return vector.transform(held.withColumns(measures).withColumn("label", (F.col("n_after") == 0).cast("double")))

    past = seen(min(_a_year_before(cutoff), cutoff - dt.timedelta(days=horizon_days))).select("features", "label").checkpoint()
    share = past.agg(F.avg("label")).first()[0]
    now = seen(cutoff)
    if share in (None, 0.0, 1.0):
        chance = F.lit(0.5 if share is None else share)
    else:
        now = LogisticRegression(maxIter=50, regParam=1e-3).fit(past).transform(now)
        chance = vector_to_array("probability")[1]
    return now.select("customer_id", (F.col("label") == 1).alias("churned"), chance.alias("churn_probability"))


def customer_lifetime_value(order_headers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each known customer's revenue in the year from ``cutoff``, and what was to be expected of it before.

    Expected are the customer's orders a year times their mean order, times one factor for all customers: by how much
    the year before the cutoff surpassed the same figure taken a year earlier.
    """
    placed = orders(order_headers).select("customer_id", "order_day", "total_due")
    a_year_later = (dt.date(cutoff.year + 1, cutoff.month, 28) if (cutoff.month, cutoff.day) == (2, 29) else cutoff.replace(year=cutoff.year + 1))
    plain = F.greatest(F.lit(0.0), _orders_a_year() * F.col("revenue").cast("double") / F.col("n"))
    past = _history(placed, _a_year_before(cutoff), cutoff)
    came, figured = past.agg(F.sum("revenue_after").cast("double"), F.sum(plain)).first()
    factor = max(0.0, came / figured) if figured else 1.0
    return _history(placed, cutoff, a_year_later).select(
        "customer_id", F.col("revenue_after").alias("actual_revenue"), (plain * factor).alias("predicted_revenue")
    )
