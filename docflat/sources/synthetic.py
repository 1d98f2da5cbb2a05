"""Seeded synthetic person and address tables of any size, for load tests.

Every value is drawn from ``md5(seed:id:field)`` of the row's id, so a table depends only on
``n`` and ``seed``, never on the number of partitions or executors.  Absent optional parts
(middle name, suffix, unit, ZIP+4) are empty strings.  The word lists are small invented ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.address import split_address_unit

# Invented first names, by the coin flip that picks a list.
GIVEN_A = ["Adam", "Bruno", "Carl", "Dmitri", "Emil", "Farid", "Goran", "Hugo", "Ivan", "Jonas"]
GIVEN_B = ["Alma", "Beata", "Clara", "Dina", "Elif", "Freya", "Greta", "Hana", "Ines", "Jana"]
SUFFIX_A = ["Jr.", "Sr.", "II", "III", "IV"]
SUFFIX_B = ["PhD", "MD", "DDS"]
SURNAMES = ["Abbott", "Berg", "Castillo", "Diaz-Lund", "Eriksen", "Fontaine", "Gallagher", "Haddad",
            "Ito", "Jovanovic", "Kowalski", "Larsen", "Moreau", "Nakamura", "O'Brien", "Petrov"]
STREET_NAMES = ["Oak", "Elm", "Pine", "Maple", "Cedar", "Birch", "Willow", "Aptos", "Hill", "Lake"]
STREET_TYPES = ["St", "Ave", "Rd", "Way", "Ln", "Blvd", "Ct"]
CITIES = ["Springfield", "Riverton", "Fairview", "Georgetown", "Madison", "Salem", "Franklin", "Clinton"]
# Two-letter codes of the US states and the District of Columbia.
STATES = ["AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "HI", "ID", "IL", "IN",
          "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH",
          "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT",
          "VT", "VA", "WA", "WV", "WI", "WY"]


def _draw(seed: int, field: str) -> Column:
    """A uniform integer in [0, 2**32) from the first eight hex digits of md5(seed:id:field)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _pick(words: list[str], seed: int, field: str) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), (_draw(seed, field) % len(words) + 1).cast("int"))


def _coin(seed: int, field: str) -> Column:
    return _draw(seed, field) % 2 == 0


def generate_people(spark: SparkSession, n: int, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """``n`` persons: given_name, middle_name, surname, suffix (absent parts are '')."""
    ids = spark.range(0, n, 1, num_partitions)
    first_list = _coin(seed, "sex")
    given = F.when(first_list, _pick(GIVEN_A, seed, "given")).otherwise(_pick(GIVEN_B, seed, "given"))
    middle = F.when(first_list, _pick(GIVEN_A, seed, "middle")).otherwise(_pick(GIVEN_B, seed, "middle"))
    suffix = F.when(first_list, _pick(SUFFIX_A, seed, "suffix")).otherwise(_pick(SUFFIX_B, seed, "suffix"))
    return ids.select(
        given.alias("given_name"),
        F.when(_coin(seed, "has_middle"), middle).otherwise(F.lit("")).alias("middle_name"),
        _pick(SURNAMES, seed, "surname").alias("surname"),
        F.when(_coin(seed, "has_suffix"), suffix).otherwise(F.lit("")).alias("suffix"),
    )


def generate_addresses(spark: SparkSession, n: int, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """``n`` addresses: id (from 1), address1, address2, city, state, zip_code, zip_code_4."""
    ids = spark.range(1, n + 1, 1, num_partitions)
    number = (_draw(seed, "number") % 9999 + 1).cast("string")
    unit_kind = F.when(_coin(seed, "unit_kind"), F.lit("Apt.")).otherwise(F.lit("Suite"))
    unit = F.concat_ws(" ", unit_kind, (_draw(seed, "unit") % 999 + 1).cast("string"))
    base = F.concat_ws(" ", number, _pick(STREET_NAMES, seed, "street"), _pick(STREET_TYPES, seed, "type"))
    street = F.when(_draw(seed, "has_unit") % 3 == 0, F.concat_ws(" ", base, unit)).otherwise(base)
    a1, a2 = split_address_unit(F.col("street"))
    return ids.select("id", street.alias("street"), _pick(CITIES, seed, "city").alias("city"),
                      _pick(STATES, seed, "state").alias("state"),
                      F.lpad((_draw(seed, "zip") % 100000).cast("string"), 5, "0").alias("zip_code"),
                      F.when(_coin(seed, "has_zip4"),
                             F.lpad((_draw(seed, "zip4") % 10000).cast("string"), 4, "0"))
                      .otherwise(F.lit("")).alias("zip_code_4")) \
        .select("id", a1.alias("address1"), a2.alias("address2"), "city", "state", "zip_code", "zip_code_4")
