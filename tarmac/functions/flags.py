"""Interpretation of the flight flag columns.

The delivered files encode the flags DepDel15, ArrDel15, Cancelled and
Diverted in several ways ('True'/'False', '1.0'/'0.0', '1.00'/'0.00') and
carry stray values ('NA', '2', '1.5', 'yes', ' true', empty text).  A flag is
*set* when its text, trimmed and lower-cased, is ``true`` or parses as a
number equal to 1.  Everything else - other numbers, other words, empty text
and missing values - is unset.  Spark's string-to-boolean cast is not used on
purpose: it accepts '2'-like values and words such as 'yes'.

The test works for string, boolean and numeric columns alike because the
value is first rendered as text, so it does not depend on whether the CSV
reader inferred a type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The encodings the delivered files use almost always, in the exact text
# written.  They are decided by a plain comparison; only other text takes
# the general rule, whose numeric parse is far costlier on words such as
# 'False'.  Both paths give the same answer for these values.
COMMON_SET_TEXTS = ("1.0", "1.00", "True", "true", "1", "TRUE")
COMMON_UNSET_TEXTS = ("0.0", "0.00", "False", "false", "0", "FALSE", "")


def _raw(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def plain_number(text: Column) -> Column:
    """The text's value if it is written as a decimal number, else NULL.  Spark's
    own cast also takes forms such as '1f' and '0x1p0', which are no flags."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def _general_is_set(raw: Column) -> Column:
    text = F.trim(raw)
    return F.coalesce((F.lower(text) == F.lit("true")) | (plain_number(text) == F.lit(1.0)), F.lit(False))


def flag_is_set(c: Column | str) -> Column:
    """True when the flag text is 'true' (any case, surrounding spaces) or a
    number equal to 1; never NULL."""
    raw = _raw(c)
    return (
        F.when(raw.isin(*COMMON_SET_TEXTS), F.lit(True))
        .when(raw.isNull() | raw.isin(*COMMON_UNSET_TEXTS), F.lit(False))
        .otherwise(_general_is_set(raw))
    )


def flag_is_recognised(c: Column | str) -> Column:
    """True when the flag text is a known encoding: 'true', 'false', a number
    equal to 0 or 1, empty text or a missing value."""
    raw = _raw(c)
    text = F.trim(raw)
    general = F.coalesce(
        (text == F.lit("")) | F.lower(text).isin("true", "false") | plain_number(text).isin(0.0, 1.0),
        F.lit(False),
    )
    return F.when(raw.isNull() | raw.isin(*COMMON_SET_TEXTS, *COMMON_UNSET_TEXTS), F.lit(True)).otherwise(general)
