"""Jobs over the stored policy tables: functions of ``(spark, base_dir)``.

``base_dir`` holds ``policy_docs.parquet`` (decoded policy documents), ``policy_feed.parquet``
(raw JSON bodies), ``policy_xml.parquet`` (raw XML bodies), ``people_docs.parquet`` and
``addresses.parquet``.  Jobs that write tables put them under a new folder of the shared
checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.functions.json import struct_to_json
from docflat.operators.nested import unnest_two_levels
from docflat.operators.profile import profile_fields
from docflat.operators.quality import read_clean, read_quarantine, write_checked
from docflat.operators.relational import value_counts
from docflat.plans import current_state as cs
from docflat.plans import feed as fd
from docflat.plans import parties as pt
from docflat.plans import policies as P
from docflat.plans import premium as pr
from docflat.plans import term_history as th
from docflat.plans import xml_policies as X
from docflat.schemas import DATE_FIELDS, HEADER_FIELDS, POLICY_DOCUMENT, STORED_POLICY
from docflat.session import read_table, work_dir
from docflat.sources.files import write_json_lines
from docflat.sources.json_docs import read_json_texts, read_json_typed


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policy_docs", STORED_POLICY)


# Flat tables ----------------------------------------------------------------------------------

def policy_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy table: the fifteen header fields, dates as UTC calendar dates."""
    return P.extract_tables(_docs(spark, base_dir), ["Policy"])["Policy"]


def policy_question_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """PolicyQuestionAnswers table: one row per top-level answer."""
    return P.extract_tables(_docs(spark, base_dir), ["PolicyQuestionAnswers"])["PolicyQuestionAnswers"]


def policy_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """PolicyAccounts table under the two-level unnesting rule."""
    return P.extract_tables(_docs(spark, base_dir), ["PolicyAccounts"])["PolicyAccounts"]


def policy_party_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party rows with their answers from the parties array, under the two-level rule."""
    return P.party_roles(P.with_dates(_docs(spark, base_dir), "UTC", [P.TERM_DATE]))


def policy_accounts_lossless(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with answers, losing no account and no account field."""
    return P.policy_accounts_lossless_table(P.with_dates(_docs(spark, base_dir), "UTC", [P.TERM_DATE]))


def policy_dates_in_zone(spark: SparkSession, base_dir: str, zone: str = "America/New_York") -> DataFrame:
    """The five epoch-millisecond dates of every document as calendar dates in ``zone``."""
    docs = _docs(spark, base_dir).select("transactionInfoGUID", "received_at", *DATE_FIELDS)
    return P.with_dates(docs, zone)


def policy_answers_all_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every answer at policy, account and party level, tagged with level and owner."""
    docs = _docs(spark, base_dir).select(*P.KEYS, "questionAnswers", "accounts", "parties")
    return P.all_answers(P.with_dates(docs, "UTC", [P.TERM_DATE]))


def policy_json_extract_all(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None,
                            zone: str = "UTC", out_dir: str | None = None) -> DataFrame:
    """Write the flat policy tables and report the rows written to each."""
    root = out_dir or work_dir(spark, "policy_json_extract_all")
    return write_flat_tables(_docs(spark, base_dir), root, names, zone)


def extract_json_files(spark: SparkSession, path: str, out_dir: str, names: Sequence[str] | None = None,
                       zone: str = "UTC", multiline: bool = True) -> DataFrame:
    """Write the flat policy tables of a JSON file, or a folder of them, to ``out_dir``.

    Each file holds one document or a list of them; with ``multiline`` off, one document per
    line, so that large files are split among tasks.  Returns the rows written to each table.
    """
    return write_flat_tables(read_json_typed(spark, path, POLICY_DOCUMENT, multiline), out_dir, names, zone)


def load_json_texts(spark: SparkSession, path: str, out_dir: str, separator: str | None = None,
                    zone: str = "UTC") -> DataFrame:
    """Write the flat policy tables of JSON files to ``out_dir``, setting aside what cannot be loaded.

    Each file holds one document, or several that end with ``separator``.  Texts that hold no document with
    both link keys go unchanged to table Quarantine, with the reason.  Returns the rows written to each table.
    """
    good, rejected = fd.split_documents(read_json_texts(spark, path, separator), f"{out_dir}/_documents")
    counts = write_flat_tables(good, out_dir, zone=zone)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/Quarantine")
    return counts.unionByName(spark.read.parquet(f"{out_dir}/Quarantine").agg(
        F.lit("Quarantine").alias("table_name"), F.count(F.lit(1)).alias("row_count")))


def write_flat_tables(docs: DataFrame, root: str, names: Sequence[str] | None = None,
                      zone: str = "UTC") -> DataFrame:
    """Write the named flat tables of ``docs`` to folders of ``root``; returns their row counts."""
    spark, counts = docs.sparkSession, []
    for name, table in P.extract_tables(docs, names, zone).items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


# Keys, transactions and terms -----------------------------------------------------------------

def policy_key_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documents lacking a link key go to quarantine with a reason; the rest to a clean table."""
    docs = _docs(spark, base_dir)
    path = out_dir or work_dir(spark, "policy_key_quarantine")
    write_checked(docs, P.key_quarantine_reason(), path)
    return read_quarantine(spark, docs.schema, path).select("transactionInfoGUID", "received_at", "reason")


def policy_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often every field of the policy documents is filled, its longest text and its distinct values."""
    return profile_fields(_docs(spark, base_dir))


def policy_source_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policy number, its rows in the documents, the JSON feed and the XML files, and its companies."""
    return P.reconcile_sources({
        "docs": _docs(spark, base_dir).select("policyNumber", "companyCode"),
        "feed": fd.valid_documents(read_table(spark, base_dir, "policy_feed")).select("policyNumber", "companyCode"),
        "xml": X.loaded(_xml(spark, base_dir)).select(F.col("id").alias("policyNumber"),
                                                      F.col("company").alias("companyCode"))})


def policy_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link keys shared by several distinct transactions."""
    return P.key_collisions(_docs(spark, base_dir))


def policy_transaction_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions of each term numbered by arrival with their premium change."""
    return P.transaction_sequence(_docs(spark, base_dir))


def policy_renewal_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms of each policy in order with the gap from the previous term's end."""
    return P.renewal_gaps(_docs(spark, base_dir))


def policy_answer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Underwriting answers that changed between consecutive transactions of a term."""
    return th.answer_changes(_docs(spark, base_dir))


def feed_term_at_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy term that was running when each valid feed document arrived, as known then."""
    path = work_dir(spark, "feed_arrivals")
    fd.valid_documents(read_table(spark, base_dir, "policy_feed")) \
        .select("feed_id", "received_at", "policyNumber").write.parquet(path)
    return th.running_terms(spark.read.parquet(path), _docs(spark, base_dir),
                            ["transactionInfoGUID", "agencyCode", "fullTermAmount", "cancellationReason"])


def policy_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions delivered more than once and whether the deliveries are identical."""
    return P.redeliveries(_docs(spark, base_dir))


# Reports --------------------------------------------------------------------------------------

def agency_net_premium_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, net written and gross premium per agency and month."""
    return P.agency_net_premium_monthly(_docs(spark, base_dir))


def top_agencies_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five agencies with the most distinct policies in every state."""
    return P.top_agencies_by_state(_docs(spark, base_dir))


def cancellations_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelling transactions and cancelled policies per company and reason."""
    return P.cancellations_by_reason(_docs(spark, base_dir))


def question_answer_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each exact answer is given to each question, over all levels."""
    return P.question_answer_frequency(_docs(spark, base_dir))


def approx_top_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent question and answer pairs."""
    return P.top_answers(_docs(spark, base_dir), 20)


def policies_without_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms whose current transaction has a missing or empty account list."""
    return P.policies_without_accounts(_docs(spark, base_dir))


def policy_term_premium_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms, premium and cancellations per state and term type over current terms."""
    return P.term_premium_summary(_docs(spark, base_dir))


def agency_cancellation_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, cancellations and cancellation rate per agency."""
    return P.agency_cancellation_rates(_docs(spark, base_dir))


def policy_state_normalized_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy terms and premium per risk state, whatever way its code is written."""
    return P.state_normalized_report(_docs(spark, base_dir))


def earned_premium_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium earned per writing company and calendar month."""
    return pr.earned_premium_monthly(_docs(spark, base_dir))


def premium_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms and premium per company, state and agency, with subtotals and a grand total."""
    return pr.premium_subtotals(_docs(spark, base_dir))


def approx_distinct_policies_by_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct policies per agency."""
    return P.approx_distinct_policies_by_agency(_docs(spark, base_dir))


def approx_premium_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of full-term premium per state."""
    return P.approx_premium_quantiles_by_state(_docs(spark, base_dir))


def party_role_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party entries, distinct persons and policies per role and relation."""
    return P.party_role_counts(_docs(spark, base_dir))


def policy_state_company_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per state with one count column per company."""
    return P.state_company_pivot(_docs(spark, base_dir))


def premium_scale_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose premium is at least 100 times the median of their state."""
    return P.premium_scale_outliers(_docs(spark, base_dir))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every exact word of the account notes."""
    notes = _docs(spark, base_dir).select(F.explode("accounts").alias("a")).select(F.col("a.note").alias("note"))
    return value_counts(notes.where(F.col("note").isNotNull()), "note", " ").withColumnRenamed("note", "word")


def top_note_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent exact words of the account notes."""
    counts = word_count(spark, base_dir)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def insured_person_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named insureds matched to person documents by normalised name."""
    return pt.insured_person_match(_docs(spark, base_dir), read_table(spark, base_dir, "people_docs"))


def insured_person_fuzzy_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named insureds matched to person documents although their names are spelled slightly differently."""
    return pt.insured_person_fuzzy_match(_docs(spark, base_dir), read_table(spark, base_dir, "people_docs"))


def party_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person named on any policy, with their latest known details."""
    return pt.party_master(_docs(spark, base_dir))


def insured_policy_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies clustered through parties sharing an encrypted tax-number token."""
    return pt.insured_policy_clusters(_docs(spark, base_dir))


# Current state --------------------------------------------------------------------------------

def policy_accounts_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """PolicyAccounts built only from the current transaction of each term."""
    cur = P.current_rows(_docs(spark, base_dir), ["accounts"])
    return unnest_two_levels(cur, "accounts", "questionAnswers", P.KEYS, ["accountNumber", "accountType"])


def policy_as_of_snapshot(spark: SparkSession, base_dir: str,
                          as_of: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The current transaction of each term as known at ``as_of`` (an instant)."""
    cutoff = F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    docs = _docs(spark, base_dir).where(F.col("received_at") <= cutoff)
    return P.current_rows(docs, ["transactionInfoGUID", "received_at", "fullTermAmount", "cancellationReason"])


def policy_current_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the policy documents into a current-state table and return the table."""
    path = out_dir or work_dir(spark, "policy_current")
    cs.merge_documents(spark, path, _docs(spark, base_dir))
    return cs.read_current(spark, path).select(*cs.current_columns())


def policy_feed_merge_into_current(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current-state table from the documents, then merged with the valid feed documents."""
    path = out_dir or work_dir(spark, "policy_current_with_feed")
    cs.merge_documents(spark, path, _docs(spark, base_dir), source="docs")
    cs.merge_documents(spark, path, fd.valid_documents(read_table(spark, base_dir, "policy_feed")), source="feed")
    return cs.read_current(spark, path).select(*cs.current_columns(with_source=True))


# Serialisation --------------------------------------------------------------------------------

def policy_header_to_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every header as a JSON object keeping nulls, exported as JSON lines."""
    header = P.extract_tables(_docs(spark, base_dir), ["Policy"])["Policy"]
    out = header.select("transactionInfoGUID", struct_to_json(F.struct(*HEADER_FIELDS)).alias("json"))
    path = out_dir or work_dir(spark, "policy_header_json")
    write_json_lines(out, "json", path)
    return out


# Feed -----------------------------------------------------------------------------------------

def policy_feed_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid feed documents; valid rows and rejected bodies are written to two tables in one pass."""
    docs = fd.feed_documents(read_table(spark, base_dir, "policy_feed"))
    rows = fd.parsed_rows(docs, extra=("batch_name", "reason", "body"))
    path = out_dir or work_dir(spark, "policy_feed_parse")
    write_checked(rows, F.col("reason"), path)
    return read_clean(spark, rows.drop("reason").schema, path).select(*fd.PARSED_COLUMNS)


def policy_feed_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed documents with dates, amounts and account lists repaired that arrive in another form."""
    return fd.repair_feed(read_table(spark, base_dir, "policy_feed"))


def policy_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed bodies with the first reason each fails."""
    return fd.quarantine_feed(read_table(spark, base_dir, "policy_feed"))


def policy_feed_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested schema inferred from all feed bodies."""
    return fd.feed_schema_report(read_table(spark, base_dir, "policy_feed"))


def policy_header_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of decoded documents stacked with those of valid feed documents."""
    return fd.header_union(_docs(spark, base_dir), read_table(spark, base_dir, "policy_feed"))


# XML ------------------------------------------------------------------------------------------

def _xml(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policy_xml")


def policy_xml_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed XML documents as nested rows; malformed ones are quarantined with their text."""
    parsed = X.load_xml_documents(_xml(spark, base_dir))
    rows = parsed.select(*X.LOADED_COLUMNS, *X.rejection())
    path = out_dir or work_dir(spark, "policy_xml_load")
    write_checked(rows, F.col("reason"), path)
    return read_clean(spark, rows.drop("reason").schema, path).select(*X.LOADED_COLUMNS)


def policy_xml_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every XML document as a JSON text, NULL when malformed."""
    return X.documents_as_json(_xml(spark, base_dir))


def policy_coverages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per coverage element of well-formed XML documents."""
    return X.coverages(X.loaded(_xml(spark, base_dir)))


def policy_risks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per risk element of well-formed XML documents."""
    return X.risks(X.loaded(_xml(spark, base_dir)))


def coverage_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverages, policies and total limit per coverage code."""
    return X.coverage_code_counts(X.loaded(_xml(spark, base_dir)))


def risk_zip_address_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risks and known addresses per risk ZIP code."""
    return X.risk_zip_address_counts(X.loaded(_xml(spark, base_dir)), read_table(spark, base_dir, "addresses"))


def xml_insured_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """XML insured surnames compared with the named insureds of the policy documents."""
    return X.insured_check(X.loaded(_xml(spark, base_dir)), _docs(spark, base_dir))
