"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    lit,
    regexp_count,
    split,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), body)[0]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))
