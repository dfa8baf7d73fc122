"""Declared schemas of every input, so no reader ever infers types with an extra scan."""

from pyspark.sql import types as T

VERSION = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("created", T.StringType()),
    ]
)

AUTHORS_PARSED = T.ArrayType(T.ArrayType(T.StringType()))

# One record of the metadata dump. JSON dumps spell two keys with hyphens; the
# readers rename them to these snake-case columns.
PAPER_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("journal_ref", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("report_no", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("versions", T.ArrayType(VERSION)),
        T.StructField("update_date", T.StringType()),
        T.StructField("authors_parsed", AUTHORS_PARSED),
    ]
)

RAW_COLUMNS = [f.name for f in PAPER_RECORD.fields]

# Columns of the metadata dump that cleaning never reads.
UNREAD_COLUMNS = [
    "submitter",
    "authors",
    "comments",
    "doi",
    "license",
    "report_no",
    "update_date",
]

CLEANED_PAPER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("journal_ref", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("authors_parsed_cleaned", AUTHORS_PARSED),
    ]
)

CLEANED_COLUMNS = [f.name for f in CLEANED_PAPER.fields]

CATEGORY_MAP = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("subcategory", T.StringType()),
    ]
)

PAPER_VECTOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

RECORD_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("authors_parsed", AUTHORS_PARSED),
        T.StructField("versions", T.ArrayType(VERSION)),
        T.StructField("update_date", T.StringType()),
    ]
)

LOOKUP_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TAG_LEXICON = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)

PAPER_REFERENCE = T.StructType(
    [
        T.StructField("ref_id", T.LongType()),
        T.StructField("citing_id", T.StringType()),
        T.StructField("cited_id", T.StringType()),
        T.StructField("cited_doi", T.StringType()),
    ]
)
