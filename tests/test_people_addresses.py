import datetime as dt
import json
import os
import uuid
from docflat.schemas import PERSON_DOCUMENT
from docflat.sources.files import read_delimited, write_delimited
from docflat.sources.json_docs import read_json_typed

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
AS_OF = dt.date(2024, 2, 28)

# Invented person documents with a missing middle name, a suffix, a leap-day birthday and no birthdate.
PEOPLE = [
    {"name": {"givenName": "Ravi", "middleName": "K", "surname": "Okafor", "birthdate": "1990-02-28"}},
    {"name": {"givenName": "ADA", "middleName": "Mae", "surname": "Okafor", "birthdate": "2000-02-29"}},
    {"name": {"givenName": "Tomas", "surname": "Berg", "suffix": "III", "birthdate": "1955-12-31", "age": 1}},
    {"name": {"givenName": "Noor", "surname": "Diaz-Lund"}},
]


def _people(spark, scratch):
    path = os.path.join(scratch, "people.json")
    with open(path, "w") as fh:
        json.dump(PEOPLE, fh)
    return read_json_typed(spark, path, PERSON_DOCUMENT)


def test_csv_export_text_and_lossy_round_trip(spark, scratch):
    df = spark.createDataFrame([("a\"b", "", None, " x ", dt.date(2000, 1, 2), 5)],
                               "given_name string, middle_name string, surname string, suffix string, "
                               "birthdate date, age int")
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    write_delimited(df, path)
    header = '"given_name"|"middle_name"|"surname"|"suffix"|"birthdate"|"age"'
    data = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            lines = open(os.path.join(path, name)).read().splitlines()
            assert lines[0] == header
            data += lines[1:]
    assert data == ['"a\\"b"|""|""|"x"|"2000-01-02"|"5"']
    back = read_delimited(spark, path).collect()
    assert [tuple(r) for r in back] == [("a\"b", None, None, "x", "2000-01-02", "5")]


ADDRESSES = [(1, "PA"), (2, "PA"), (3, "NJ"), (4, "DE")]
TYPES = [(1, 1, "physical"), (2, 1, "mailing"), (3, 2, "physical"), (4, 3, "billing"), (5, 9, "billing"),
         (6, None, "mailing"), (7, 4, "po_box")]


def _address_tables(spark):
    a = spark.createDataFrame(ADDRESSES, "id long, state string")
    t = spark.createDataFrame(TYPES, "id long, addr_id long, addr_type string")
    return a, t
