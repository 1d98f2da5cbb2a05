"""People named on policies: named-insured matching and policy clusters through shared persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.functions.text import normalize_name
from docflat.operators.graph import connected_components


NAME = ["first_name", "last_name"]


def insured_names(policies: DataFrame) -> DataFrame:
    """Distinct normalised names of named insureds, with their number of policies."""
    return (policies.select("policyNumber", F.explode("parties").alias("p"))
            .where((F.col("p.partyRoleType") == "NamedInsured")
                   & F.col("p.firstName").isNotNull() & F.col("p.lastName").isNotNull())
            .select("policyNumber", normalize_name("p.firstName").alias("first_name"),
                    normalize_name("p.lastName").alias("last_name"))
            .groupBy(*NAME).agg(F.count_distinct("policyNumber").alias("policies")))


def person_names(people: DataFrame) -> DataFrame:
    """Distinct normalised names of person documents, with their number of documents."""
    return (people.where(F.col("name.givenName").isNotNull() & F.col("name.surname").isNotNull())
            .select(normalize_name("name.givenName").alias("first_name"),
                    normalize_name("name.surname").alias("last_name"))
            .groupBy(*NAME).agg(F.count(F.lit(1)).alias("people")))


def insured_person_match(policies: DataFrame, people: DataFrame) -> DataFrame:
    """Named insureds matched to person documents by normalised first and last name.

    Both sides are aggregated to one row per normalised name before the join, so the join
    works on distinct names, never on pairs of rows.
    """
    return (insured_names(policies).join(person_names(people), NAME, "inner")
            .select(*NAME, "policies", "people"))


def _shortened(name: Column) -> Column:
    """A text and all texts that lack one of its characters."""
    n = F.length(name)
    cut = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n)))
    return F.array_distinct(F.concat(F.array(name), F.when(n > 0, cut).otherwise(F.array().cast("array<string>"))))


def insured_person_fuzzy_match(policies: DataFrame, people: DataFrame, max_distance: int = 2) -> DataFrame:
    """Named insureds matched to person documents whose names differ by up to ``max_distance`` characters.

    The distance counts characters to insert, delete or replace, first and last name taken together.  Two
    names that close become equal when up to ``max_distance`` characters are deleted from each.  So every
    distinct name is copied once per such shortened form, equal forms bring names together, and the edit
    distance then decides.  No close pair is missed, and a common surname alone brings no names together.

    A name has far more forms than Spark expects of it, so both sides are always shuffled, never sent
    whole to every executor, and a form carries only a hash of its name.
    """
    insured = insured_names(policies).withColumn("insured", F.xxhash64(*NAME))
    person = person_names(people).withColumn("person", F.xxhash64(*NAME)) \
        .withColumnsRenamed({"first_name": "given_name", "last_name": "surname"})
    tasks = int(policies.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def forms(names: DataFrame, name: str, *parts: str) -> DataFrame:
        form = F.array(F.concat_ws("\n", *parts))
        for _ in range(max_distance):
            form = F.array_distinct(F.flatten(F.transform(form, _shortened)))
        return names.select(name, *parts).repartition(tasks, name).select(
            name, F.explode(F.transform(form, lambda x: F.xxhash64(x))).alias("form"))

    close = (forms(insured, "insured", *NAME).hint("merge")
             .join(forms(person, "person", "given_name", "surname"), "form").select("insured", "person").distinct())
    distance = F.levenshtein("first_name", "given_name") + F.levenshtein("last_name", "surname")
    return (close.join(insured, "insured").join(person, "person")
            .withColumn("distance", distance).where(F.col("distance") <= max_distance)
            .select(*NAME, "given_name", "surname", "distance", "policies", "people"))


PERSON_FIELDS = ["firstName", "middleName", "lastName", "nameSuffix", "contact", "homePhone"]


def party_master(policies: DataFrame) -> DataFrame:
    """One record per person (encryptedSSN) named on any policy, with the number of their policies.

    Every field is chosen separately: its latest value that isn't blank.  Latest is decided by arrival, then
    transaction id, then the last place in the document's list.  Values are compared before they are
    shuffled, so that a person on very many policies isn't collected in one task.
    """
    fields = F.arrays_zip(*[f"parties.{name}" for name in ["encryptedSSN", *PERSON_FIELDS]])
    party = (policies.select("received_at", "transactionInfoGUID", F.posexplode(fields).alias("place", "p"))
             .select("received_at", "transactionInfoGUID", "place", "p.*"))
    # Counting distinct policies along with the fields would shuffle all values twice.
    named = policies.select("policyNumber", F.explode("parties.encryptedSSN").alias("encryptedSSN")).distinct()
    latest = [F.max(F.when(F.col(name).rlike(r"(?U)\S"), F.struct(
        "received_at", "transactionInfoGUID", "place", F.col(name).alias("value")))).alias(name)
        for name in PERSON_FIELDS]
    return (party.unionByName(named, allowMissingColumns=True).where(F.col("encryptedSSN") != "")
            .groupBy("encryptedSSN").agg(*latest, F.count("policyNumber").alias("policies"))
            .select("encryptedSSN", *[F.col(name)["value"].alias(name) for name in PERSON_FIELDS], "policies"))


def insured_policy_clusters(policies: DataFrame) -> DataFrame:
    """Policies grouped into connected components through parties sharing an ``encryptedSSN``.

    The component id is the smallest policy number of the component; policies without a shared
    person are components of one.
    """
    numbers = policies.where(F.col("policyNumber").isNotNull()).select("policyNumber").distinct()
    links = (policies.where(F.col("policyNumber").isNotNull())
             .select("policyNumber", F.explode("parties").alias("p"))
             .select("policyNumber", F.col("p.encryptedSSN").alias("token"))
             .where(F.col("token").isNotNull() & (F.col("token") != "")))
    labels = connected_components(numbers, links, item="policyNumber", token="token")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "policyNumber", F.col("component").alias("cluster_id"), "cluster_size")
