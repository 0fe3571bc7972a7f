"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tarmac.functions.flags import flag_is_set, flag_is_recognised
from tarmac.functions.rates import percentage, to_warehouse_percentage
from tarmac.functions.staged_text import parse_staged_text, staged_parse_failures

__all__ = [
    "flag_is_set",
    "flag_is_recognised",
    "percentage",
    "to_warehouse_percentage",
    "parse_staged_text",
    "staged_parse_failures",
]
