"""Typed reading of the staged airport-day batch from its text fields.

The staged batch is CSV text.  Instead of relying on the CSV reader's own
field conversion (which differs between modes and versions), the fields are
read as strings and converted here with explicit rules:

* airport is kept as is; empty text becomes NULL;
* every other field is trimmed; empty text becomes NULL;
* date must be ``yyyy-MM-dd`` and name a real calendar day;
* counts must be whole numbers inside the signed 32-bit range;
* percentages must be plain decimal numbers, read as double.

A field that does not follow its rule becomes NULL (permissive reading);
``staged_parse_failures`` reports such fields for strict reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import COUNT_COLUMNS, PERCENTAGE_COLUMNS, STAGED_SCHEMA

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

STAGED_FIELD_NAMES = [f.name for f in STAGED_SCHEMA.fields]


def _trimmed(name: str) -> Column:
    text = F.trim(F.col(name).cast("string"))
    return F.when(text != F.lit(""), text)


def _airport() -> Column:
    text = F.col("airport").cast("string")
    return F.when(text != F.lit(""), text)


def _date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _count(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def _pct(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def _parsed_fields() -> dict[str, Column]:
    fields = {"airport": _airport(), "date": _date(_trimmed("date"))}
    fields.update({c: _count(_trimmed(c)) for c in COUNT_COLUMNS})
    fields.update({c: _pct(_trimmed(c)) for c in PERCENTAGE_COLUMNS})
    return fields


def parse_staged_text(text_df: DataFrame) -> DataFrame:
    """Nine text columns -> the typed staged schema, one row per input row."""
    fields = _parsed_fields()
    return text_df.select(*[fields[name].alias(name) for name in STAGED_FIELD_NAMES])


def staged_parse_failures(text_df: DataFrame) -> DataFrame:
    """One row per non-empty field that fails its rule: column name and raw
    text.  Empty and missing fields are NULL, not failures."""
    fields = _parsed_fields()
    checks = []
    for name in STAGED_FIELD_NAMES:
        if name == "airport":
            continue
        raw = _trimmed(name)
        checks.append(
            F.when(raw.isNotNull() & fields[name].isNull(), F.struct(F.lit(name).alias("column"), raw.alias("value")))
        )
    failures = text_df.select(F.explode(F.array(*checks)).alias("failure")).where(F.col("failure").isNotNull())
    return failures.select("failure.column", "failure.value")
