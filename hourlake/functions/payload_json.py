"""Parsing payload bodies in the JVM, one payload at a time.

A body is parsed once with a declared schema in which every hourly element is
text, so a bad element never nulls its whole array. The body is wrapped in an
array with an end marker behind it. A body holding exactly one JSON value then
parses to two elements, the marker last; truncated text, trailing text or values
and an empty body do not. NaN, Infinity and -Infinity count as numbers. Member
names are case-sensitive.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# A JSON string, or a number token outside strings.
_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?(?:[0-9][0-9.eE+\-]*|Infinity|NaN))'
# No accepted body holds this character unescaped.
_MARK = "\u0001"


# Marks the end of a body; random, so that no body can hold it.
_END = uuid.uuid4().hex


def hourly_struct(variables: Sequence[str], element: T.DataType = T.StringType()) -> T.StructType:
    """``hourly`` with time as text and each variable as an array of ``element``."""
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(v, T.ArrayType(element)) for v in variables if v != "time"]
    return T.StructType(fields)


def document_schema(variables: Sequence[str], element: T.DataType = T.StringType()) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("hourly", hourly_struct(variables, element)),
                                     T.StructField("utc_offset_seconds", T.DoubleType()),
                                     T.StructField("_end", T.StringType())]))


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit(f',{{"_end":"{_END}"}}]'))


def is_whole(document: Column) -> Column:
    """True when a parsed document is one value followed by the end marker."""
    return (F.size(document) == 2) & F.coalesce(F.try_element_at(document, F.lit(2))["_end"] == _END, F.lit(False))


def has_unknown_numbers(body: Column) -> Column:
    """True when the body holds a number token such as INF or +Infinity, which the
    parser takes but JSON with NaN and infinities doesn't have."""
    outside_text = F.regexp_replace(body, r'"(?:[^"\\]|\\.)*+"', '""')
    return (body.contains("INF") | body.contains("+Infinity")) & outside_text.rlike(r"INF|\+Infinity")


def parse_document(body: Column, variables: Sequence[str],
                   element: T.DataType = T.StringType()) -> Column:
    """Array holding the parsed top-level value; NULL when the body is not
    valid JSON, and also when it is valid but not an object or null.

    With ``element`` DoubleType, numbers are read straight into doubles, which
    is several times faster than rendering each one as text; an array holding
    any element that is not a number or NaN token then comes back NULL.
    """
    return F.from_json(_wrapped(body), document_schema(variables, element), JSON_OPTIONS)


def is_single_json_value(body: Column) -> Column:
    """True when the body is exactly one JSON value of any kind.

    It re-reads the body, so callers evaluate it only for the rare bodies the
    object parse rejects.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), T.ArrayType(T.StringType()), JSON_OPTIONS)
    return F.coalesce((F.size(values) == 2) & (F.try_element_at(values, F.lit(2)) == _END), F.lit(False))


def with_quoted_numbers(body: Column) -> Column:
    """A valid body with every number token as a string, so that it is read as written."""
    marked = F.regexp_replace(body, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def member_names(body: Column) -> Column:
    """Names and values of the hourly object's members, as a map of text.

    Only the variable audits need this; it re-serialises every member.
    """
    schema = T.ArrayType(T.StructType([
        T.StructField("hourly", T.MapType(T.StringType(), T.StringType()))]))
    return F.element_at(F.from_json(_wrapped(body), schema, JSON_OPTIONS), 1)["hourly"]


def whole_offset(seconds: Column) -> Column:
    """A body's UTC offset: whole seconds, at most a day either way, else NULL."""
    return F.when((F.abs(seconds) <= 86400) & (seconds == F.rint(seconds)), seconds.try_cast("long"))
