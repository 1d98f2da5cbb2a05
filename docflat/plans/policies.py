"""Policy documents: the flat policy tables and the reports built on them.

A policy document carries a header, top-level underwriting answers, billing accounts with
their own answers, and parties with their own answers.  The flat tables are keyed by
``(policyNumber, termEffectiveDate)``, which is not unique: a policy has several terms and a
term several transactions.  Dates arrive as epoch milliseconds and become calendar dates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflat.functions.dates import epoch_millis_to_date, epoch_millis_to_dates
from docflat.functions.text import to_upper
from docflat.operators.dedup import first_per_key, last_per_key
from docflat.operators.nested import (
    answers_all_levels,
    unnest,
    unnest_two_levels,
    unnest_two_levels_lossless,
)
from docflat.operators.profile import sketched
from docflat.operators.relational import pivot_counts, sort_rows, top_k_per_group
from docflat.schemas import DATE_FIELDS, HEADER_FIELDS
from docflat.session import work_dir

KEYS = ["policyNumber", "termEffectiveDate"]
TERM_DATE = "termEffectiveDate"


def term_date(col: str = TERM_DATE) -> Column:
    """The UTC calendar date of an epoch-millisecond column."""
    return epoch_millis_to_date(col)


def with_dates(df: DataFrame, zone: str | None = "UTC", cols: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Turn the epoch-millisecond date fields present in ``df`` into calendar dates in ``zone``."""
    return epoch_millis_to_dates(df, [c for c in cols if c in df.columns], zone)


# ---------------------------------------------------------------------------------------------
# Flat tables.  Each expects the date fields already converted (see ``extract_tables``).

def policy_header_table(df: DataFrame) -> DataFrame:
    """Table Policy: the fifteen header fields of every document, in order."""
    return df.select(*HEADER_FIELDS)


def policy_question_answers_table(df: DataFrame) -> DataFrame:
    """Table PolicyQuestionAnswers: the policy key and every field of each top-level answer."""
    return unnest(df, "questionAnswers", KEYS)


def policy_accounts_table(df: DataFrame) -> DataFrame:
    """Table PolicyAccounts: accounts and their answers under the two-level rule."""
    return unnest_two_levels(df, "accounts", "questionAnswers", KEYS, ["accountNumber", "accountType"])


def policy_party_roles_table(df: DataFrame, outer: str = "accounts",
                             child_keys: Sequence[str] = ("accountNumber", "accountType")) -> DataFrame:
    """Table PolicyPartyRoles under the two-level rule.

    With its defaults it unnests the accounts array, which is the table's established content;
    pass ``outer="parties"`` and party child keys for the rows of the parties array.
    """
    return unnest_two_levels(df, outer, "questionAnswers", KEYS, list(child_keys))


def party_roles(df: DataFrame) -> DataFrame:
    """Party rows with their answers, child keys ``partyRoleType``, ``firstName``, ``lastName``."""
    return policy_party_roles_table(df, "parties", ("partyRoleType", "firstName", "lastName"))


def policy_accounts_lossless_table(df: DataFrame) -> DataFrame:
    """Accounts with answers where no account and no account field is lost."""
    return unnest_two_levels_lossless(df, "accounts", "questionAnswers", KEYS)


EXTRACTORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "Policy": policy_header_table,
    "PolicyQuestionAnswers": policy_question_answers_table,
    "PolicyAccounts": policy_accounts_table,
    "PolicyPartyRoles": policy_party_roles_table,
}


def extract_tables(df: DataFrame, names: Sequence[str] | None = None, zone: str | None = "UTC",
                   extractors: Mapping[str, Callable[[DataFrame], DataFrame]] = EXTRACTORS,
                   ) -> dict[str, DataFrame]:
    """Convert the date fields once, then derive the named flat tables from one source.

    Unknown names raise ``ValueError`` listing the valid ones before anything runs.  Each
    table reads only the columns it needs, so deriving all of them scans about one source's
    worth of bytes in total.
    """
    wanted = list(extractors) if names is None else list(names)
    unknown = [n for n in wanted if n not in extractors]
    if unknown:
        raise ValueError(f"unknown table(s) {unknown}; valid names: {sorted(extractors)}")
    dated = with_dates(df, zone)
    return {n: extractors[n](dated) for n in wanted}


# ---------------------------------------------------------------------------------------------
# Transactions and terms.

def first_deliveries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ``transactionInfoGUID``: its earliest delivery, projected to ``cols``."""
    keep = list(dict.fromkeys(["transactionInfoGUID", "received_at", *cols]))
    return first_per_key(df.select(*keep), ["transactionInfoGUID"], ["received_at"]).select(*cols)


def current_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The current transaction of every policy term, projected to ``cols``.

    Term key: ``policyNumber`` and the UTC date of ``termEffectiveDate``; rows with a NULL key
    are skipped.  The current row has the latest ``received_at``, ties going to the greatest
    ``transactionInfoGUID``.  Returns the key (as a date) and ``cols``.
    """
    keyed = (df.where(F.col("policyNumber").isNotNull() & F.col(TERM_DATE).isNotNull())
             .withColumn(TERM_DATE, term_date()))
    keep = list(dict.fromkeys([*KEYS, "received_at", "transactionInfoGUID", *cols]))
    picked = last_per_key(keyed.select(*keep), KEYS, ["received_at", "transactionInfoGUID"])
    return picked.select(*KEYS, *[c for c in cols if c not in KEYS])


CURRENT_COLUMNS = [
    "transactionInfoGUID", "received_at", "agencyCode", "companyCode", "primaryRiskState",
    "termType", "cancellationReason", "fullTermAmount", "offSetAmount", "onSetAmount",
    "effectiveDate", "expirationDate", "policyInceptionDate", "termExpirationDate",
]


def current_state(df: DataFrame) -> DataFrame:
    """The current-state table: one row per policy term with the current transaction's fields."""
    return with_dates(current_rows(df, CURRENT_COLUMNS), "UTC",
                      [c for c in DATE_FIELDS if c != TERM_DATE])


def key_quarantine_reason() -> Column:
    """Why a document cannot link its child rows, NULL when it can."""
    pn = F.col("policyNumber")
    return (F.when(pn.isNull() | pn.rlike(r"(?U)^\s*$"), F.lit("missing_policy_number"))
            .when(F.col(TERM_DATE).isNull(), F.lit("missing_term_effective_date")))


def key_collisions(df: DataFrame) -> DataFrame:
    """Terms whose link key is shared by several distinct transactions."""
    keyed = (df.where(F.col("policyNumber").isNotNull() & F.col(TERM_DATE).isNotNull())
             .select("policyNumber", term_date().alias(TERM_DATE), "transactionInfoGUID"))
    return (keyed.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("transactionInfoGUID").alias("transactions"))
            .where(F.col("transactions") > 1))


def transaction_sequence(df: DataFrame) -> DataFrame:
    """Transactions of each term numbered in arrival order, with the premium change."""
    firsts = first_deliveries(df, ["transactionInfoGUID", "received_at", "policyNumber",
                                   TERM_DATE, "fullTermAmount"])
    keyed = (firsts.where(F.col("policyNumber").isNotNull() & F.col(TERM_DATE).isNotNull())
             .withColumn(TERM_DATE, term_date()))
    w = Window.partitionBy(*KEYS).orderBy("received_at", "transactionInfoGUID")
    return keyed.select(
        *KEYS, "transactionInfoGUID", "received_at",
        F.row_number().over(w).alias("seq"),
        "fullTermAmount",
        (F.col("fullTermAmount") - F.lag("fullTermAmount").over(w)).alias("premium_change"),
    )


def renewal_gaps(df: DataFrame) -> DataFrame:
    """Terms of each policy in order, with the gap in days after the previous term's end."""
    keyed = df.where(F.col("policyNumber").isNotNull() & F.col(TERM_DATE).isNotNull())
    terms = (keyed.groupBy("policyNumber", term_date().alias("term_start"))
             .agg(F.max(epoch_millis_to_date("termExpirationDate")).alias("term_end")))
    w = Window.partitionBy("policyNumber").orderBy("term_start")
    prev = F.lag("term_end").over(w)
    return terms.select("policyNumber", "term_start", "term_end", prev.alias("prev_term_end"),
                        F.date_diff("term_start", prev).cast("int").alias("gap_days"))


def redeliveries(df: DataFrame) -> DataFrame:
    """Transactions delivered more than once, and whether all deliveries are identical.

    Each row is reduced to the SHA-256 of its JSON form where it is read, so only ids, times and
    digests are shuffled.
    """
    body = F.struct(*[c for c in df.columns if c not in ("transactionInfoGUID", "received_at")])
    digest = F.sha2(F.to_json(body, {"ignoreNullFields": "false"}), 256)
    return (df.select("transactionInfoGUID", "received_at", digest.alias("digest"))
            .groupBy("transactionInfoGUID").agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                (F.min("digest") == F.max("digest")).alias("identical"))
            .where(F.col("deliveries") > 1))


def reconcile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every policy number in each source, and all its company codes.

    Each source has policyNumber and companyCode; blank numbers are skipped.  Columns: policyNumber, one count
    per source (0 where it lacks the policy), and companies, ascending, without NULL and empty codes.
    """
    rows = None
    for name, source in sources.items():
        part = source.where(F.col("policyNumber").rlike(r"(?U)\S")).withColumn("_source", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("_source") == name).alias(name) for name in sources]
    return rows.groupBy("policyNumber").agg(
        *counts, F.sort_array(F.collect_set(F.nullif("companyCode", F.lit("")))).alias("companies"))


# ---------------------------------------------------------------------------------------------
# Reports.

def agency_net_premium_monthly(df: DataFrame) -> DataFrame:
    firsts = first_deliveries(df, ["agencyCode", "effectiveDate", "onSetAmount", "offSetAmount",
                                   "fullTermAmount"])
    month = F.trunc(epoch_millis_to_date("effectiveDate"), "month")
    return (firsts.groupBy("agencyCode", month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.coalesce("onSetAmount", F.lit(0.0)) + F.coalesce("offSetAmount", F.lit(0.0)))
                 .alias("written"),
                 F.sum("fullTermAmount").alias("gross")))


def top_agencies_by_state(df: DataFrame, k: int = 5) -> DataFrame:
    per_agency = (df.where(F.col("primaryRiskState").isNotNull() & F.col("agencyCode").isNotNull()
                           & F.col("policyNumber").isNotNull())
                  .groupBy("primaryRiskState", "agencyCode")
                  .agg(F.count_distinct("policyNumber").alias("policies")))
    ranked = top_k_per_group(per_agency, ["primaryRiskState"],
                             [F.col("policies").desc(), F.col("agencyCode").asc()], k)
    return ranked.select("primaryRiskState", F.col("rank").cast("int"), "agencyCode", "policies")


def cancellations_by_reason(df: DataFrame) -> DataFrame:
    firsts = first_deliveries(df, ["companyCode", "cancellationReason", "policyNumber"])
    return (firsts.where(F.col("cancellationReason").isNotNull())
            .groupBy("companyCode", "cancellationReason")
            .agg(F.count(F.lit(1)).alias("cancellations"),
                 F.count_distinct("policyNumber").alias("policies")))


def all_answers(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every non-NULL answer at policy, account and party level with its level and owner."""
    return answers_all_levels(df, keys)


def question_answer_frequency(df: DataFrame) -> DataFrame:
    answers = all_answers(df.select(*KEYS, "questionAnswers", "accounts", "parties"))
    return (answers.groupBy("questionCode", "textValue")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count_distinct("policyNumber").alias("policies")))


def top_answers(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (question, answer) pairs over all levels, with their counts.

    Pairs are counted exactly with a partial aggregation (cheap: one row per pair per task), so
    the returned counts carry no estimation error; the top ``k`` is a bounded ordered take.
    """
    answers = all_answers(df.select(*KEYS, "questionAnswers", "accounts", "parties"))
    counts = answers.groupBy("questionCode", "textValue").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("questionCode").asc_nulls_first(),
                         F.col("textValue").asc_nulls_first()).limit(k)
    return top.select("questionCode", "textValue", F.col("n").cast("double").alias("approx_answers"))


def policies_without_accounts(df: DataFrame) -> DataFrame:
    """Terms whose current transaction has no accounts; only that fact is shuffled, no account."""
    state = (F.when(F.col("accounts").isNull(), F.lit("null"))
             .when(F.size("accounts") == 0, F.lit("empty")))
    return (current_rows(df.withColumn("accounts_state", state), ["transactionInfoGUID", "accounts_state"])
            .where(F.col("accounts_state").isNotNull()))


def term_premium_summary(df: DataFrame) -> DataFrame:
    cur = current_rows(df, ["primaryRiskState", "termType", "fullTermAmount", "cancellationReason"])
    return (cur.groupBy("primaryRiskState", "termType")
            .agg(F.count(F.lit(1)).alias("terms"),
                 F.sum("fullTermAmount").alias("total_premium"),
                 F.avg("fullTermAmount").alias("avg_premium"),
                 F.count("cancellationReason").alias("cancelled")))


def agency_cancellation_rates(df: DataFrame) -> DataFrame:
    """Transactions (first deliveries), cancellations and their ratio per agency."""
    return (first_deliveries(df, ["agencyCode", "cancellationReason"]).groupBy("agencyCode")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count("cancellationReason").alias("cancellations"))
            .withColumn("cancellation_rate", F.col("cancellations") / F.col("transactions")))


def normalized_state() -> Column:
    """The risk state trimmed and upper-cased; blank counts as NULL."""
    return F.nullif(to_upper(F.regexp_replace("primaryRiskState", r"(?U)^\s+|\s+$", "")), F.lit(""))


def state_normalized_report(df: DataFrame) -> DataFrame:
    """Current terms and their premium per risk state, whatever way its code is written."""
    return (current_rows(df, ["primaryRiskState", "fullTermAmount"])
            .groupBy(normalized_state().alias("state"))
            .agg(F.count(F.lit(1)).alias("terms"), F.sum("fullTermAmount").alias("total_premium")))


def approx_distinct_policies_by_agency(df: DataFrame, sketch_size: int = 14) -> DataFrame:
    """Estimated distinct policies per agency, from sketches of ``2 ** sketch_size`` registers.

    Tasks exchange one sketch per agency, which stays small for an agency with few policies, instead of all
    distinct pairs.  The standard error is below 1 %.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(sketched("policyNumber"), sketch_size))
    return (df.where(F.col("agencyCode").isNotNull() & F.col("policyNumber").isNotNull())
            .groupBy("agencyCode").agg(estimate.cast("double").alias("approx_policies")))


def approx_premium_quantiles_by_state(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per state from mergeable quantile sketches."""
    q = F.percentile_approx("fullTermAmount", [0.5, 0.9], accuracy)
    return (df.where(F.col("primaryRiskState").isNotNull() & F.col("fullTermAmount").isNotNull())
            .groupBy("primaryRiskState")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("primaryRiskState", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def party_role_counts(df: DataFrame) -> DataFrame:
    parties = (df.select("policyNumber", F.explode("parties").alias("p"))
               .where(F.col("p").isNotNull())
               .select("policyNumber", "p.partyRoleType", "p.relationToInsured", "p.encryptedSSN"))
    return (parties.groupBy("partyRoleType", "relationToInsured")
            .agg(F.count(F.lit(1)).alias("parties"),
                 F.count_distinct("encryptedSSN").alias("persons"),
                 F.count_distinct("policyNumber").alias("policies")))


def state_company_pivot(df: DataFrame, companies: Sequence[str] | None = None) -> DataFrame:
    """Rows per state with one count column per company (found in the data unless given)."""
    return sort_rows(pivot_counts(df, ["primaryRiskState"], "companyCode", companies), ["primaryRiskState"])


def premium_scale_outliers(df: DataFrame, factor: float = 100.0, accuracy: int = 10000) -> DataFrame:
    """Transactions whose full-term premium is at least ``factor`` times their state's median.

    Catches amounts entered in the wrong unit (for example cents as dollars).  The median per
    state comes from a mergeable quantile sketch.  The medians are written out and read back, so
    that Spark knows how small they are and broadcasts them instead of shuffling rows by state.
    """
    rows = df.where(F.col("primaryRiskState").isNotNull() & F.col("fullTermAmount").isNotNull())
    path = work_dir(df.sparkSession, "state-medians")
    rows.groupBy("primaryRiskState").agg(
        F.percentile_approx("fullTermAmount", 0.5, accuracy).alias("state_median")).write.parquet(path)
    medians = df.sparkSession.read.parquet(path)
    joined = rows.select("transactionInfoGUID", "received_at", "policyNumber", "primaryRiskState",
                         "fullTermAmount").join(medians, "primaryRiskState")
    ratio = F.when(F.col("state_median") > 0, F.col("fullTermAmount") / F.col("state_median"))
    return (joined.withColumn("ratio", ratio).where(F.col("ratio") >= factor)
            .select("transactionInfoGUID", "received_at", "policyNumber", "primaryRiskState",
                    "fullTermAmount", "state_median", "ratio"))
