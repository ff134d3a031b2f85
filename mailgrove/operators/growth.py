"""How a mail network grows: who writes to whom each month, and which people and contacts are new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgrove.functions.arrays import explode_rows
from mailgrove.operators.sending import utc_month


def _per_month(seen: DataFrame, key: Column, name: str) -> DataFrame:
    """Distinct values of ``key`` per month, and those never seen before; a value has at most one row a month."""
    months = seen.groupBy(key).agg(F.collect_set("month").alias("months"))
    return months.select(F.explode("months").alias("month"), F.array_min("months").alias("first")).groupBy("month").agg(
        F.count(F.lit(1)).alias(f"n_{name}"), F.count_if(F.col("month") == F.col("first")).alias(f"n_new_{name}"))


def monthly_growth(messages: DataFrame) -> DataFrame:
    """Per UTC month: distinct and new contacts and addresses. ``messages`` has sent, sender and recipients.

    A contact is a sender and another address that it wrote to. Messages without a time are left out.
    """
    sent = messages.where("sent is not null and sender != ''").withColumn("month", utc_month(F.col("sent")))
    contacts = explode_rows(sent, ["month", "sender"], F.col("recipients"), "recipient").where(
        "recipient != '' and recipient != sender").distinct()
    people = contacts.select("month", F.explode(F.array("sender", "recipient")).alias("address"))
    return _per_month(contacts, F.struct("sender", "recipient").alias("contact"), "contacts").join(
        _per_month(people, F.col("address"), "addresses"), "month")
