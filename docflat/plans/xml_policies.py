"""Raw XML policy documents: loading, JSON conversion, coverages, risks and checks.

Every XML leaf is kept as text.  A body that is not well-formed is quarantined; all other
tables are built from the well-formed ones only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.operators.quality import first_failure
from docflat.schemas import XML_POLICY
from docflat.sources.xml_docs import parse_xml_bodies, xml_to_json

LOADED_COLUMNS = ["xml_id", "id", "company", "insured", "coverage", "risks"]


def load_xml_documents(xml: DataFrame) -> DataFrame:
    """Every XML row parsed under the declared shape, with its ``body`` and ``well_formed``."""
    return parse_xml_bodies(xml, XML_POLICY, "body", keep=("xml_id", "body"))


def loaded(xml: DataFrame) -> DataFrame:
    """Well-formed documents as nested rows."""
    return load_xml_documents(xml).where("well_formed").select(*LOADED_COLUMNS)


def rejection() -> list[Column]:
    """Why a parsed document goes to quarantine and its text; both NULL for a good one."""
    malformed = ~F.col("well_formed")
    return [first_failure((malformed, "malformed")).alias("reason"),
            F.when(malformed, F.col("body")).alias("body")]


def documents_as_json(xml: DataFrame) -> DataFrame:
    """One JSON text per XML row (NULL for a malformed body)."""
    return xml_to_json(xml, XML_POLICY, "body", keep=("xml_id",))


def coverages(docs: DataFrame) -> DataFrame:
    """One row per coverage element of loaded documents."""
    return docs.select("xml_id", F.inline("coverage"))


def risks(docs: DataFrame) -> DataFrame:
    """One row per risk element inside the risks wrapper of loaded documents."""
    return docs.select("xml_id", F.inline("risks.risk"))


def element_counts(docs: DataFrame, *more: Column) -> DataFrame:
    """Documents summarised by their numbers of coverages and risks, and columns ``more``."""
    return docs.select("xml_id", "id", "company", _count(F.col("coverage")).alias("coverages"),
                       _count(F.col("risks.risk")).alias("risks"), *more)


def _count(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def coverage_code_counts(docs: DataFrame) -> DataFrame:
    """Per coverage code: coverages, distinct policies and the total readable limit."""
    cov = docs.select("id", F.inline("coverage"))
    limit = F.when(F.col("limitAmount").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("limitAmount").cast("double"))
    return cov.groupBy("code").agg(
        F.count(F.lit(1)).alias("coverages"),
        F.count_distinct("id").alias("policies"),
        F.sum(limit).alias("total_limit"),
    )


def risk_zip_address_counts(docs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per risk ZIP: number of risks and of addresses with that exact ZIP code."""
    per_zip = (risks(docs).where(F.col("zip").isNotNull()).groupBy("zip")
               .agg(F.count(F.lit(1)).alias("risks")))
    per_addr = (addresses.groupBy(F.col("zip_code").alias("zip"))
                .agg(F.count(F.lit(1)).alias("addresses")))
    return per_zip.join(per_addr, "zip", "left").select(
        "zip", "risks", F.coalesce(F.col("addresses"), F.lit(0)).alias("addresses"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def insured_check(docs: DataFrame, policies: DataFrame) -> DataFrame:
    """Compare each XML insured surname with the named insureds of same-numbered documents.

    Policy documents are first reduced to one row per (policy number, set of named-insured
    last names) with a row count, so a policy number repeated in many documents joins once per
    distinct name set.
    """
    names = F.array_sort(F.array_distinct(F.transform(
        F.filter("parties", lambda p: p.isNotNull() & (p["partyRoleType"] == "NamedInsured")
                 & p["lastName"].isNotNull()),
        lambda p: _strip(p["lastName"]))))
    per_policy = (policies.where(F.col("policyNumber").isNotNull())
                  .select("policyNumber", F.coalesce(names, F.array().cast("array<string>")).alias("names"))
                  .groupBy("policyNumber", "names").agg(F.count(F.lit(1)).alias("n")))
    xml = docs.select("xml_id", "id", F.col("insured.surname").alias("surname"))
    joined = xml.join(per_policy, xml["id"] == per_policy["policyNumber"], "left")
    s = _strip(F.col("surname"))
    hit = s.isNotNull() & (s != "") & F.array_contains(F.col("names"), s)
    return joined.groupBy("xml_id", "id", "surname").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("docs"),
        F.coalesce(F.sum(F.when(hit, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("matches"),
    )
