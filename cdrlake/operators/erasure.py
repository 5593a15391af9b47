"""Erase subscribers from call records and roster, while counts and revenue stay complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category, phone_e164


def _listed(table: DataFrame, value: Column, listed: DataFrame, flag: str, salts: int) -> DataFrame:
    """Add ``flag``: true where ``value`` is in the one column of ``listed``, which holds it once, else NULL.

    ``table`` may hold one value in a large share of its rows, so the rows of
    a value are spread over ``salts`` join keys, and ``listed`` is repeated for each.
    """
    spread = table.withColumn("_value", value).withColumn("_salt", F.pmod(F.hash("cdr_id"), F.lit(salts)))
    found = listed.toDF("_value").select("_value", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"), F.lit(True).alias(flag))
    return spread.join(found, ["_value", "_salt"], "left").drop("_value", "_salt")


def without_customers(cdr: DataFrame, customers: DataFrame, erase: Column, salts: int = 16) -> tuple[DataFrame, DataFrame]:
    """Calls and roster without the customers for whom ``erase`` is true.

    Every call stays.  It loses its ``customer_id`` if that customer is
    erased, and its ``destination_number`` if that is a number of theirs, in
    whatever form it is written.  A number that a remaining customer also has
    is kept.
    """
    gone = F.coalesce(erase, F.lit(False))
    ids = customers.where(gone).select("customer_id").distinct()
    numbers = (customers.select(phone_e164("phone_number").alias("number"), gone.alias("gone"))
               .where(F.col("number").isNotNull()).groupBy("number").agg(F.min("gone").alias("gone")).where("gone").select("number"))
    calls = _listed(cdr, F.col("customer_id"), ids, "_caller_gone", salts)
    calls = _listed(calls, phone_e164("destination_number"), numbers, "_called_gone", salts)
    blank = {"customer_id": "_caller_gone", "destination_number": "_called_gone"}
    cleaned = calls.select(*(F.when(F.col(blank[name]).isNull(), F.col(name)).alias(name) if name in blank else F.col(name)
                             for name in cdr.columns))
    return cleaned, customers.where(~gone)


def is_closed() -> Column:
    """True for subscribers whose account is closed."""
    return norm_category("status") == "closed"
