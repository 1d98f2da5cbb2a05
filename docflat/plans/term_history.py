"""The history of policy terms: what was known about a term at any moment, and what changed in between.

A term is a policy number with the UTC date on which the term begins.  At any moment its state is the
document received last up to then; of documents received at the same moment, the one with the greatest
transaction id counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflat.functions.dates import epoch_millis_to_date, utc_date
from docflat.operators.intervals import join_containing
from docflat.plans.policies import KEYS, TERM_DATE, all_answers, first_deliveries, term_date
from docflat.session import work_dir

TRACKED = ["agencyCode", "companyCode", "primaryRiskState", "termType", "cancellationReason",
           "fullTermAmount", "offSetAmount", "onSetAmount"]
HISTORY_COLUMNS = [*KEYS, "valid_from", "valid_to", *TRACKED]


def delivered_states(docs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The documents from which states are formed, thinned out to key, order and ``cols``."""
    keyed = docs.where(F.col("policyNumber").isNotNull() & F.col(TERM_DATE).isNotNull())
    return keyed.select("policyNumber", term_date().alias(TERM_DATE), "received_at", "transactionInfoGUID",
                        *[c for c in cols if c != "transactionInfoGUID"])


def term_states(states: DataFrame) -> DataFrame:
    """One row per state of a term, valid from ``valid_from`` up to ``valid_to`` (NULL for the last).

    ``states`` comes from :func:`delivered_states`.  A row forms a state if the next one of its term arrives
    later, so repeated rows and the order of the input don't matter.
    """
    arrival = Window.partitionBy(*KEYS).orderBy("received_at", "transactionInfoGUID")
    return (states.withColumn("valid_to", F.lead("received_at").over(arrival))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at")))
            .withColumnRenamed("received_at", "valid_from"))


def unbroken_periods(states: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Merge neighbouring states of a term that agree in all ``tracked`` columns, NULL being equal to NULL."""
    order = Window.partitionBy(*KEYS).orderBy("valid_from")
    fields = F.struct(*tracked)
    begins = (F.row_number().over(order) == 1) | ~fields.eqNullSafe(F.lag(fields).over(order))
    return (states.withColumn("_begins", begins).where("_begins")
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .select(*KEYS, "valid_from", "valid_to", *tracked))


def term_history(docs: DataFrame) -> DataFrame:
    """The whole history of every term: one row per longest period without a change."""
    return unbroken_periods(term_states(delivered_states(docs, TRACKED)))


def state_at(history: DataFrame, moment: Column) -> DataFrame:
    """The rows of a history that hold at ``moment``, at most one per term."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def running_terms(arrivals: DataFrame, docs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add to every arrival the term of its policy that was running then, as known at that moment.

    ``arrivals`` has an id column, received_at and policyNumber, and is read twice.  A term runs from its
    first day up to, not including, its expiration; of several, the one that began last counts.  All added
    columns are NULL if no term was running.
    """
    states = term_states(delivered_states(docs, ["termExpirationDate", *cols])).withColumn(
        "termExpirationDate", epoch_millis_to_date("termExpirationDate"))
    known = (F.col("valid_from") <= F.col("received_at")) & (
        F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
    found = join_containing(arrivals.withColumn("_day", utc_date("received_at")), states, ["policyNumber"],
                            "_day", TERM_DATE, "termExpirationDate", known)
    added = [TERM_DATE, "termExpirationDate", *cols]
    term = F.when(F.col(TERM_DATE).isNotNull(), F.struct(*added))
    return (found.groupBy(*arrivals.columns).agg(F.max(term).alias("_term"))
            .select(*arrivals.columns, *[F.col("_term")[c].alias(c) for c in added]))


def changeable_transactions(docs: DataFrame) -> DataFrame:
    """First deliveries of the terms that have several transactions, numbered by arrival (seq), with all answers.

    Accounts and parties are cut down to their number and their answers before anything is shuffled.
    """
    docs = docs.withColumns({"accounts": F.arrays_zip("accounts.accountNumber", "accounts.questionAnswers"),
                             "parties": F.arrays_zip("parties.sequenceNumber", "parties.questionAnswers")})
    answers = ["questionAnswers", "accounts", "parties"]
    firsts = first_deliveries(docs, ["transactionInfoGUID", "received_at", *KEYS, *answers])
    order = Window.partitionBy(*KEYS).orderBy("received_at", "transactionInfoGUID")
    return (firsts.where(F.col("policyNumber").isNotNull() & F.col(TERM_DATE).isNotNull())
            .withColumn(TERM_DATE, term_date())
            .withColumns({"seq": F.row_number().over(order), "_next": F.lead(F.lit(1)).over(order)})
            .where((F.col("seq") > 1) | F.col("_next").isNotNull())
            .select(*KEYS, "transactionInfoGUID", "seq", *answers))


def answer_changes(docs: DataFrame) -> DataFrame:
    """Underwriting answers whose texts changed between consecutive transactions of a term.

    A transaction is its first delivery.  Its answers are grouped by level, owner and question, and the
    texts of a group are compared as a multiset.  A group that only one of the two transactions holds is no
    change.  Columns: the term, transactionInfoGUID and seq of the later transaction, level, owner,
    questionCode, old_texts and new_texts (ascending, NULL first).
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "kept-transactions")
    changeable_transactions(docs).write.parquet(path)
    transaction = ["transactionInfoGUID", "seq"]
    group = [*KEYS, "level", "owner", "questionCode"]
    # collect_list leaves out NULLs, but not structs that hold one.
    texts = F.transform(F.sort_array(F.collect_list(F.struct("textValue"))), lambda x: x["textValue"])
    # All transactions of a group come together at once, for the lists and for their comparison.
    lists = (all_answers(spark.read.parquet(path), [*KEYS, *transaction]).repartition(*group)
             .groupBy(*group, *transaction).agg(texts.alias("new_texts")))
    before = Window.partitionBy(*group).orderBy("seq")
    return (lists.withColumn("old_texts", F.when(F.lag("seq").over(before) == F.col("seq") - 1,
                                                 F.lag("new_texts").over(before)))
            .where(F.col("old_texts").isNotNull() & ~F.col("old_texts").eqNullSafe(F.col("new_texts")))
            .select(*KEYS, *transaction, "level", "owner", "questionCode", "old_texts", "new_texts"))
