"""Parse files that contain a JSON array of records, tracking malformed files and records."""

from pyspark.sql import DataFrame

from adprism.functions.payloads import parse_array, parse_object
from adprism.functions.sql import columns, case_when, aliased_columns
from adprism.sources.schemas import Schema, to_ddl


def explode_records(
    files: DataFrame, array_expr: str, schema: Schema, has_id: str
) -> DataFrame:
    """Return one row per array element, with `record`, `record_text`, `position` and the file's other columns.

    An unreadable file or an empty array yields one row with a null position. For an invalid file or
    record, `problem` holds the rejection reason and `rejected_text` holds the raw text.
    Elements are parsed individually, so a malformed value does not affect the others.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    elements = (
        files.withColumns(columns(elements=parse_array(array_expr)))
        .select(
            *passthrough_cols,
            "elements",
            *aliased_columns(
                unreadable="elements IS NULL",
                text="if(elements IS NULL, content, NULL)",
            ),
        )
        .selectExpr(
            *passthrough_cols,
            "unreadable",
            "text",
            "posexplode_outer(elements) AS (position, element)",
        )
    )
    rejection_reason = case_when(
        [
            ("unreadable", "unreadable file"),
            (
                f"position IS NOT NULL AND ({has_id}) IS NOT TRUE",
                "record without an id",
            ),
        ]
    )
    return (
        elements.withColumns(
            columns(record_text="if(element.is_object, element.text, NULL)")
        )
        .withColumns(columns(record=parse_object("record_text", to_ddl(schema))))
        .withColumns(columns(problem=rejection_reason))
        .withColumns(
            columns(
                rejected_text="if(problem IS NULL, NULL, coalesce(element.text, text))"
            )
        )
        .select(
            *passthrough_cols,
            "position",
            "record",
            "record_text",
            "problem",
            "rejected_text",
        )
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records from the output of `explode_records`."""
    return records.filter("position IS NOT NULL AND problem IS NULL").drop(
        "problem", "rejected_text"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected files and records with their rejection reason and raw text."""
    return records.filter("problem IS NOT NULL").select(
        "file_name", "position", "problem", "rejected_text"
    )
