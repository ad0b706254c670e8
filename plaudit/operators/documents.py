"""Result rows as the JSON documents of the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions import payloads
from plaudit.operators.scaling import with_column_computed_once

# The document's fields and their types in the index.
INDEX_MAPPING = {
    "dynamic": "strict",
    "properties": {
        "videoId": {"type": "keyword"},
        "created_at": {"type": "date", "format": "yyyy-MM-dd'T'HH:mm:ss"},
        "videoTitle": {
            "type": "text",
            "fields": {"keyword": {"type": "keyword", "ignore_above": 256}},
        },
        "comment": {"type": "text", "fielddata": True},
        "prediction": {"type": "double"},
        "positive_comments": {"type": "long"},
        "negative_comments": {"type": "long"},
        "percentuale_positivi": {"type": "double"},
        "percentuale_negativi": {"type": "double"},
    },
}

_FIELD_TO_COLUMN = {"videoId": "video_id", "videoTitle": "video_title"}

# Lucene's limit on the length of one indexed term.
_MAX_KEYWORD_BYTES = 32_766

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_TOO_LONG = "is too long for a keyword"
_BAD_DATE = "does not have the mapped format"


def _get_field_column(field: str) -> Column:
    return F.col(_FIELD_TO_COLUMN.get(field, field))


def document() -> Column:
    """A result row as one line of JSON. Null fields are left out."""
    fields = (
        _get_field_column(field).alias(field) for field in INDEX_MAPPING["properties"]
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("document")


def list_present_fields() -> Column:
    """The fields that a row's :func:`document` has, joined by commas in code-point order."""
    names = (
        F.when(_get_field_column(field).isNotNull(), field)
        for field in sorted(INDEX_MAPPING["properties"])
    )
    return F.concat_ws(",", *names).alias("field_names")


def get_mapping_violation() -> Column:
    """Why an index with :data:`MAPPING` would refuse a result row, or null if it would not."""
    too_long = F.when(
        F.octet_length("video_id") > _MAX_KEYWORD_BYTES, f"videoId {_TOO_LONG}"
    )
    return too_long.when(
        ~F.col("created_at").rlike(_DATE_PATTERN), f"created_at {_BAD_DATE}"
    )


def with_result_columns(documents: DataFrame) -> DataFrame:
    """The inverse of :func:`document`: add the result columns that ``document`` holds, and its ``field_names``."""
    mapped = {
        name: settings["type"] for name, settings in INDEX_MAPPING["properties"].items()
    }
    fields = {
        name: kind if kind in ("long", "double") else "string"
        for name, kind in mapped.items()
    }
    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return with_column_computed_once(
        documents, "_read", F.from_json("document", schema)
    ).select(
        *documents.columns,
        *(
            F.col("_read")[name].alias(_FIELD_TO_COLUMN.get(name, name))
            for name in fields
        ),
        payloads.field_names(F.col("document")).alias("field_names"),
    )


def _get_field_violation(member: Column) -> Column:
    """Like the index, this takes any scalar as text and a quoted number as a number."""
    kind = payloads.json_type(member["value"])
    text = F.coalesce(payloads.string_value(member["value"]), member["value"])
    number = F.when(
        text.rlike(r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"), F.abs(text.try_cast("double"))
    )
    faults = {
        "keyword": F.when(F.octet_length(text) > _MAX_KEYWORD_BYTES, _TOO_LONG),
        "date": F.when(
            ~text.rlike(_DATE_PATTERN) | text.try_cast("timestamp_ntz").isNull(),
            _BAD_DATE,
        ),
        "text": F.lit(None).cast("string"),
        "double": F.when(
            ~F.coalesce(number < float("inf"), F.lit(False)), "is not a number"
        ),
        "long": F.when(
            ~F.coalesce(number < 2.0**63, F.lit(False)), "is not a 64-bit number"
        ),
    }
    fault = F.when(
        ~member["name"].isin(*INDEX_MAPPING["properties"]), "is not in the mapping"
    )
    fault = fault.when(kind == "null", None).when(
        kind.isin("object", "array"), "is not a single value"
    )
    for mapped, of_type in faults.items():
        names = [
            name
            for name, settings in INDEX_MAPPING["properties"].items()
            if settings["type"] == mapped
        ]
        fault = fault.when(member["name"].isin(names), of_type)
    return F.concat(member["name"], F.lit(" "), fault)


def get_document_violation(text: Column) -> Column:
    """Why JSON text from another writer does not fit :data:`MAPPING`, by its first bad field; null if it fits."""
    faults = F.array_compact(
        F.transform(payloads.object_members(text), _get_field_violation)
    )
    return F.get(
        F.coalesce(faults, F.array(F.lit("the document is not one JSON object"))), 0
    )
