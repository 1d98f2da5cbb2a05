"""Premium reports over the current state of every policy term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.functions.dates import epoch_millis_to_date
from docflat.plans.policies import TERM_DATE, current_rows, normalized_state


def spread_over_months(df: DataFrame, amount: str, start: str, end: str, stop: str) -> DataFrame:
    """Spread ``amount`` evenly over the days from ``start`` up to ``end``, summed per calendar month.

    Only days before ``stop`` count.  One row per month with such a day: the columns of ``df``, month_start
    and ``part``.  The parts of a month are differences of what has accrued at its ends, so that those of
    all months add up to the whole amount.
    """
    stop_day = F.least(F.col(end), F.col(stop))
    months = F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub("_stop", 1), "month"), F.expr("interval 1 month"))

    def accrued(day: Column) -> Column:
        return F.col(amount) * F.date_diff(day, F.col(start)) / F.date_diff(F.col(end), F.col(start))

    first = F.greatest(F.col("month_start"), F.col(start))
    after = F.least(F.add_months("month_start", 1), F.col("_stop"))
    return (df.withColumn("_stop", stop_day).where(F.col(start) < F.col("_stop"))
            .withColumn("month_start", F.explode(months))
            .withColumn("part", accrued(after) - accrued(first)).drop("_stop"))


def earned_premium_monthly(docs: DataFrame) -> DataFrame:
    """Premium earned per writing company and calendar month.

    Every day of a term earns the same part of its premium; a cancelled term stops earning on the
    cancellation's effective date.
    """
    terms = current_rows(docs, ["companyCode", "termExpirationDate", "effectiveDate", "cancellationReason",
                                "fullTermAmount"]).where(F.col("fullTermAmount").isNotNull())
    ends = epoch_millis_to_date("termExpirationDate")
    cancelled = F.when(F.col("cancellationReason").isNotNull(), epoch_millis_to_date("effectiveDate"))
    terms = terms.select("companyCode", "fullTermAmount", TERM_DATE, ends.alias("ends"),
                         F.coalesce(cancelled, ends).alias("stops"))
    return (spread_over_months(terms, "fullTermAmount", TERM_DATE, "ends", "stops")
            .groupBy("companyCode", "month_start")
            .agg(F.count(F.lit(1)).alias("terms"), F.sum("part").alias("earned")))


def premium_subtotals(docs: DataFrame) -> DataFrame:
    """Terms and premium per company, state and agency, with subtotals and a grand total.

    ``level`` names what a row sums up: agency, state, company or total.  It tells a missing state or agency
    apart from a subtotal.  Terms are summed up per agency first, so that only these sums are rolled up.
    """
    agencies = (current_rows(docs, ["companyCode", "primaryRiskState", "agencyCode", "fullTermAmount"])
                .groupBy("companyCode", normalized_state().alias("state"), "agencyCode")
                .agg(F.count(F.lit(1)).alias("terms"), F.sum("fullTermAmount").alias("premium")))
    level = F.element_at(F.create_map(*map(F.lit, (0, "agency", 1, "state", 3, "company", 7, "total"))),
                         F.grouping_id().cast("int"))
    return (agencies.rollup("companyCode", "state", "agencyCode")
            .agg(level.alias("level"), F.sum("terms").alias("terms"), F.sum("premium").alias("total_premium"))
            .select("level", "companyCode", "state", "agencyCode", "terms", "total_premium"))
