"""The raw JSON policy feed: validation, quarantine, schema report and merges.

Each feed row carries one JSON text.  A body is accepted when it is exactly one JSON object
whose ``policyNumber`` is a JSON string and whose ``termEffectiveDate`` is a JSON integer;
fields are then read with the declared policy schema, a mistyped field turning NULL for that
row only.  Catalyst prunes the declared schema to the fields a job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.operators.quality import read_clean, read_quarantine, write_checked
from docflat.plans.policies import TERM_DATE, with_dates
from docflat.schemas import ACCOUNT, DATE_FIELDS, HEADER_FIELDS, POLICY_DOCUMENT, POLICY_HEADER
from docflat.sources.json_docs import (
    infer_json_schema,
    json_body_reason,
    json_type,
    parse_json_body,
    typed_value,
    with_parsed_variant,
)

FEED_KEEP = ["feed_id", "batch_name", "received_at"]
PARSED_COLUMNS = ["feed_id", "received_at", *HEADER_FIELDS, "account_count"]
#: A parsed feed row as stored: with its batch and, if rejected, the reason and the text.
LOADED_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    *[T.StructField(f.name, T.DateType() if f.name in DATE_FIELDS else f.dataType) for f in POLICY_HEADER],
    T.StructField("account_count", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in ("batch_name", "reason", "body")],
])


def feed_documents(feed: DataFrame) -> DataFrame:
    """Every feed row with its rejection ``reason`` (NULL when valid) and the document fields.

    Document fields are raw: dates stay epoch milliseconds.  Rejected rows keep their ``body``,
    so that they can be repaired and loaded again; for valid rows it is NULL.
    """
    keep = [c for c in FEED_KEEP if c in feed.columns]
    checked = with_parsed_variant(feed.select(*keep, "body"), "body", "_variant").select(
        *keep, "body", "_variant",
        json_body_reason("body", "policyNumber", "termEffectiveDate", F.col("_variant")).alias("reason"))
    return checked.select(
        *keep, "reason", F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        parse_json_body("body", POLICY_DOCUMENT, F.col("_variant")).alias("_doc")) \
        .select(*keep, "reason", "body", "_doc.*")


def _size(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.size(name)).cast("int")


def parsed_rows(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Feed documents shaped as the parsed-feed table: header with UTC dates and account count."""
    return with_dates(docs.withColumn("account_count", _size("accounts"))).select(*PARSED_COLUMNS, *extra)


def valid_documents(feed: DataFrame) -> DataFrame:
    """Accepted feed documents with raw fields (for merging into other tables)."""
    return feed_documents(feed).where(F.col("reason").isNull()).drop("reason", "body")


def parse_feed(feed: DataFrame) -> DataFrame:
    """The accepted documents of the feed, one row per valid body."""
    return parsed_rows(valid_documents(feed))


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """The rejected bodies of the feed, each with the first reason it fails."""
    return (feed_documents(feed).where(F.col("reason").isNotNull())
            .select("feed_id", "batch_name", "reason"))


AMOUNT_FIELDS = [f.name for f in POLICY_HEADER if isinstance(f.dataType, T.DoubleType)]
#: Amounts written as text: digits, maybe in groups of three, with an optional sign and decimal part.
_AMOUNT_TEXT = r"^-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _repairs(parsed: Column) -> dict[str, Column]:
    """For every field that can be repaired, the value of its other form; NULL if it hasn't that form."""
    def text(name: str, pattern: str) -> Column:
        value = F.when(json_type(parsed, f"$.{name}") == "STRING", F.try_variant_get(parsed, f"$.{name}", "string"))
        return F.when(value.rlike(pattern), value)

    accounts = F.try_variant_get(parsed, "$.accounts", "variant")
    return {
        **{name: text(name, _DATE_TEXT).try_cast("date") for name in DATE_FIELDS},
        **{name: F.replace(text(name, _AMOUNT_TEXT), F.lit(","), F.lit("")).try_cast("double") for name in AMOUNT_FIELDS},
        "accounts": F.when(F.schema_of_variant(accounts).startswith("OBJECT"), F.array(typed_value(accounts, ACCOUNT))),
    }


def repaired_documents(feed: DataFrame) -> DataFrame:
    """Feed documents, where dates, amounts and account lists that arrive in another form are repaired.

    A text ``yyyy-MM-dd`` is a date, a text like ``1,234.50`` an amount, and a single account a list of one.
    Any other value of a wrong type stays NULL.  Returns one row per body that is one JSON object with a
    policy number and, after repair, a term date: feed_id, received_at, the header with UTC dates, the
    nested lists, and ``repaired``, the names of the repaired fields in ascending order.
    """
    rows = with_parsed_variant(feed.select("feed_id", "received_at", "body"))
    rows = rows.select("feed_id", "received_at", "_variant", parse_json_body("body", POLICY_DOCUMENT, F.col("_variant"))
                       .alias("_doc"), F.struct(*[c.alias(n) for n, c in _repairs(F.col("_variant")).items()]).alias("_fixed"))
    has_term = (json_type(F.col("_variant"), f"$.{TERM_DATE}") == "BIGINT") | F.col(f"_fixed.{TERM_DATE}").isNotNull()
    rows = rows.where((json_type(F.col("_variant"), "$.policyNumber") == "STRING") & has_term)
    names = sorted([*DATE_FIELDS, *AMOUNT_FIELDS, "accounts"])
    dated = with_dates(rows.select("feed_id", "received_at", "_fixed", "_doc.*"))
    return dated.withColumns({
        **{name: F.coalesce(F.col(f"_fixed.{name}"), F.col(name)) for name in names},
        "repaired": F.array_compact(F.array(*[F.when(F.col(f"_fixed.{n}").isNotNull(), F.lit(n)) for n in names])),
    }).drop("_fixed")


def repair_feed(feed: DataFrame) -> DataFrame:
    """:func:`repaired_documents` shaped as the parsed feed, with the names of the repaired fields."""
    return repaired_documents(feed).withColumn("account_count", _size("accounts")).select(*PARSED_COLUMNS, "repaired")


def split_documents(texts: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Policy documents of JSON texts, and the texts that hold none, with the reason.

    ``texts`` has column ``body``.  At every level of a document, unknown fields are ignored and a value
    whose JSON type doesn't fit is NULL.  Every text is parsed once; both results are stored in ``path``.
    """
    v = F.col("_variant")
    rows = with_parsed_variant(texts.select("body")).select(
        typed_value(v, POLICY_DOCUMENT).alias("document"),
        json_body_reason("body", "policyNumber", "termEffectiveDate", v).alias("_why"), "body")
    rows = rows.select("document", F.when(F.col("_why").isNotNull(), F.col("body")).alias("body"), "_why")
    write_checked(rows, F.col("_why"), path)
    spark = texts.sparkSession
    return (read_clean(spark, rows.schema, path).select("document.*"),
            read_quarantine(spark, rows.schema, path).select("body", "reason"))


def feed_schema_report(feed: DataFrame) -> DataFrame:
    """The nested schema inferred from every body, with parseable and unparseable counts."""
    return infer_json_schema(feed, "body")


def header_union(docs: DataFrame, feed: DataFrame) -> DataFrame:
    """Headers of decoded documents and of valid feed documents, aligned by column name."""
    left = with_dates(docs.select(*HEADER_FIELDS, "received_at"))
    right = with_dates(valid_documents(feed).select(*HEADER_FIELDS, "received_at", "feed_id"))
    return left.unionByName(right, allowMissingColumns=True)
