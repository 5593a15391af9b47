"""Destination countries of called numbers, by the longest calling code that fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.money import exact_sum
from cdrlake.functions.text import phone_e164

#: Digits of the longest calling code.
LONGEST_CODE = 7


def destination_country_mix(cdr: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Calls and revenue by country; 'unknown' where no code fits or the longest has no country, 'none' without a number.

    Only the first LONGEST_CODE digits of a number matter, so calls are added up
    by them first.  Each of these beginnings then looks up its own beginnings
    among the codes by equality, and takes the longest one found.
    """
    digits = F.substring(phone_e164("destination_number"), 2, LONGEST_CODE)
    begun = cdr.groupBy(digits.alias("digits")).agg(F.count(F.lit(1)).alias("calls"), exact_sum("cost").alias("cost"))
    codes = calling_codes.where(F.col("code").rlike(rf"^[0-9]{{1,{LONGEST_CODE}}}\z")).select("code", "country").distinct()
    lengths = F.sequence(F.lit(1), F.lit(LONGEST_CODE))
    countries = (begun.where(F.col("digits").isNotNull())
                 .select("digits", F.explode(F.transform(lengths, lambda n: F.substring("digits", F.lit(1), n))).alias("code"))
                 .join(codes, "code").groupBy("digits").agg(F.max_by("country", F.length("code")).alias("country")))
    country = F.when(F.col("digits").isNull(), "none").otherwise(F.coalesce("country", F.lit("unknown")))
    return begun.join(countries, "digits", "left").groupBy(country.alias("country")).agg(
        F.sum("calls").alias("calls"), F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("revenue"))
