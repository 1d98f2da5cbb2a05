"""Declared schemas of the documents this library reads."""

from pyspark.sql import types as T

ANSWER = T.StructType([
    T.StructField("questionCode", T.StringType()),
    T.StructField("sequenceNumber", T.LongType()),
    T.StructField("textValue", T.StringType()),
])

ACCOUNT = T.StructType([
    T.StructField("accountNumber", T.StringType()),
    T.StructField("accountType", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("questionAnswers", T.ArrayType(ANSWER)),
])

PARTY = T.StructType([
    T.StructField("partyType", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("homePhone", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("middleName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("nameSuffix", T.StringType()),
    T.StructField("sequenceNumber", T.LongType()),
    T.StructField("encryptedSSN", T.StringType()),
    T.StructField("partyRoleType", T.StringType()),
    T.StructField("relationToInsured", T.StringType()),
    T.StructField("questionAnswers", T.ArrayType(ANSWER)),
])

# The fifteen header fields of a policy document, in the order of the Policy table.
HEADER_FIELDS = [
    "agencyCode", "cancellationReason", "companyCode", "effectiveDate", "expirationDate",
    "fullTermAmount", "offSetAmount", "onSetAmount", "policyInceptionDate", "policyNumber",
    "primaryRiskState", "termEffectiveDate", "termExpirationDate", "termType",
    "transactionInfoGUID",
]

# The five header fields that carry epoch milliseconds.
DATE_FIELDS = [
    "effectiveDate", "expirationDate", "policyInceptionDate", "termEffectiveDate",
    "termExpirationDate",
]

_HEADER_TYPES = {
    "fullTermAmount": T.DoubleType(), "offSetAmount": T.DoubleType(),
    "onSetAmount": T.DoubleType(),
    **{name: T.LongType() for name in DATE_FIELDS},
}

POLICY_HEADER = T.StructType([
    T.StructField(name, _HEADER_TYPES.get(name, T.StringType())) for name in HEADER_FIELDS
])

# A policy document as sent in JSON: header, top-level answers and accounts.
POLICY_DOCUMENT = T.StructType(
    POLICY_HEADER.fields + [
        T.StructField("questionAnswers", T.ArrayType(ANSWER)),
        T.StructField("accounts", T.ArrayType(ACCOUNT)),
    ]
)

# The same document with its parties.
POLICY_DOCUMENT_WITH_PARTIES = T.StructType(
    POLICY_DOCUMENT.fields + [T.StructField("parties", T.ArrayType(PARTY))]
)

# Table policy_docs: decoded documents with the time each was received.
STORED_POLICY = T.StructType(
    [T.StructField("received_at", T.TimestampType())] + POLICY_DOCUMENT_WITH_PARTIES.fields
)

PERSON_NAME = T.StructType([
    T.StructField("givenName", T.StringType()),
    T.StructField("middleName", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("age", T.IntegerType()),
])

# A person document: one ``name`` object.
PERSON_DOCUMENT = T.StructType([T.StructField("name", PERSON_NAME)])

# Table people_docs: person documents with their number.
STORED_PERSON = T.StructType([T.StructField("person_id", T.LongType())] + PERSON_DOCUMENT.fields)

# An XML policy document: attributes and leaves are all kept as text.
XML_POLICY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("insured", T.StructType([
        T.StructField("givenName", T.StringType()),
        T.StructField("surname", T.StringType()),
    ])),
    T.StructField("coverage", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("limitAmount", T.StringType()),
        T.StructField("deductible", T.StringType()),
    ]))),
    T.StructField("risks", T.StructType([
        T.StructField("risk", T.ArrayType(T.StructType([
            T.StructField("zip", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("construction", T.StringType()),
        ]))),
    ])),
])

ADDRESS_COLUMNS = ["id", "street", "city", "state", "zip_code", "zip_code_4"]
