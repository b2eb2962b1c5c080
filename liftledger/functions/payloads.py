"""Decoding of the API's JSON responses, and measures of the nested workouts inside them."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from liftledger.schemas import COUNT_BODY, PAGE_BODY, struct

HTTP_OK = 200
# Workouts per page; the most that the API allows.
PAGE_SIZE = 10

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_MARKER = f"m{uuid.uuid4().hex}"


def parse_json_object(body: Column, schema: StructType) -> Column:
    """Decode text that is one whole, well-formed JSON object; anything else gives null.

    On its own ``from_json`` returns what it read before a cut and ignores text after the object. So the body is read as
    the first item of a list. The second must then be a marker that no body can know.
    """
    item = StructType([*schema, *struct(_end=StringType())])
    wrapped = concat(lit(f'{{"{_MARKER}":['), body, lit(f',{{"_end":"{_MARKER}"}}]}}'))
    parsed = from_json(
        wrapped, struct(**{_MARKER: ArrayType(item)}, broken=StringType()), _STRICT_JSON
    )

    def checked(envelope: Column) -> Column:
        first, second = (get(envelope[_MARKER], place) for place in (0, 1))
        return when(
            envelope["broken"].isNull() & (second["_end"] == _MARKER),
            first.dropFields("_end"),
        )

    # The lambda binds the parsed value; three direct field accesses would be rewritten into three parses.
    return transform(array(parsed), checked)[0]


def workout_count(status: Column, body: Column) -> Column:
    """The number in a count response; null if the request failed or the body gives none."""
    return when(status == HTTP_OK, parse_json_object(body, COUNT_BODY)["workout_count"])


def parse_page_workouts(body: Column, schema: StructType = PAGE_BODY) -> Column:
    """The workouts listed on a page, possibly none; null if the page is unreadable."""
    return parse_json_object(body, schema)["workouts"]


def page_count(workouts: Column) -> Column:
    """The number of pages that it takes to list so many workouts."""
    return call_function("div", workouts, lit(PAGE_SIZE)) + (
        workouts % PAGE_SIZE > 0
    ).cast("long")


def list_size(values: Column) -> Column:
    """The length of a list, 0 if it is null."""
    return coalesce(array_size(values), lit(0)).cast("long")


def set_count(exercises: Column) -> Column:
    """The number of sets in all of a workout's exercises."""
    zero = lit(0).cast("long")
    return coalesce(
        aggregate(exercises["sets"], zero, lambda total, sets: total + list_size(sets)),
        zero,
    )
