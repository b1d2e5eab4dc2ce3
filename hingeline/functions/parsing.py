"""Helpers for parsing text columns strictly, and only once."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    flatten,
    from_json,
    get,
    json_array_length,
    lit,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_pushdown_barrier(expression: Column) -> Column:
    """The same value, behind a one-row generator that filters are not pushed through.

    A filter on a plain derived column gets its own copy of the expression, which would parse
    every text several times.
    """
    return explode(array(expression))


def parse_strict_json(text: Column, data_type: str) -> Column:
    """The text as a value of `data_type`; null unless all of it is exactly one JSON value.

    Fields of the wrong type are null. `from_json` alone ignores whatever follows the first
    value, so the text is parsed as the only element of an array, and must leave that array open
    for a second element.
    """
    values = from_json(
        concat(lit("["), text, lit("]")), f"array<{data_type}>", STRICT_JSON_OPTIONS
    )
    leaves_room = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    alone = F.filter(array(values), lambda parsed: array_size(parsed) == 1)
    return when(leaves_room, get(flatten(alone), 0))
