"""Attribute functions: text values, flattened rows, key tokens and JSON text.

Attributes are a flat JSON object of strings, numbers and booleans.  Filters
compare the *text* of a value, so ``123`` and ``"123"`` are the same to them,
and numbers are written canonically (``1.50`` reads as ``1.5``, ``1e3`` as
``1000``).  Everything here is a native expression over ``VARIANT``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST_NORMAL = 2.0**-1022
WHOLE_NUMBERS = 2**53  # up to here doubles hold every whole number


def parse_attributes(json_text: Column) -> Column:
    """Attributes JSON text to VARIANT (NULL when it is not valid JSON)."""
    return F.try_parse_json(json_text)


def attribute_map(attributes: Column) -> Column:
    """A VARIANT object to ``map<string, variant>``; NULL for anything else."""
    return F.try_variant_get(attributes, "$", "map<string,variant>")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it.
    Within functions over maps and arrays Spark computes each use anew."""
    return F.transform(F.array(value), then)[0]


def number_text(number: Column) -> Column:
    """The shortest decimal that reads back as the same double, without exponent and
    without trailing zeros or point.

    A decimal of up to 15 digits survives the way through a double, so 15, 16 and 17
    digits are tried.  Only the smallest doubles may need fewer.  (A few large or
    small powers of two keep 17 digits where a less near decimal has 16.)  NULL for NULL.
    """
    written = lambda digits: F.call_function("format_string", F.concat(F.lit("%."), digits.cast("string"), F.lit("e")), number)
    more = F.when(F.abs(number) < SMALLEST_NORMAL, F.sequence(F.lit(0), F.lit(16))).otherwise(F.sequence(F.lit(15), F.lit(16)))
    short = _once(
        F.format_string("%.14e", number),
        lambda usual: F.when((F.abs(number) >= SMALLEST_NORMAL) & (usual.cast("double") == number), usual)
        .otherwise(F.filter(F.transform(more, written), lambda text: text.cast("double") == number)[0]),
    )
    # The parts of "-1.250e+03": digits "125" and the place of the point.
    parts = _once(short, lambda text: F.struct(
        F.regexp_replace(F.regexp_replace(text, "e.*|[-.]", ""), "(?<=.)0+$", "").alias("digits"),
        (F.substring_index(text, "e", -1).cast("int") + 1).alias("point"),
    ))

    def plain(part: Column) -> Column:
        digits, point = part["digits"], part["point"]
        return (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(F.length(digits) <= point, F.rpad(digits, point, F.lit("0")))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
        )

    return F.when(number.isNotNull(), F.concat(F.when(number < 0, "-").otherwise(""), _once(parts, plain)))


def value_text(value: Column) -> Column:
    """The text of one attribute value: strings as themselves, booleans as
    ``true``/``false``, numbers in canonical decimal form."""
    whole = lambda number: F.when(number.between(-WHOLE_NUMBERS, WHOLE_NUMBERS), number.cast("string")).otherwise(number_text(number.cast("double")))
    return _once(
        F.schema_of_variant(value),
        lambda kind: F.when(kind == "STRING", F.variant_get(value, "$", "string"))
        .when(kind == "BOOLEAN", F.variant_get(value, "$", "boolean").cast("string"))
        .when(kind == "BIGINT", _once(F.variant_get(value, "$", "bigint"), whole))
        .otherwise(_once(F.variant_get(value, "$", "double"), number_text)),
    )


def attribute_text(attributes: Column) -> Column:
    """``map<string, string>`` of key to value text, the form filters compare against."""
    return F.transform_values(attribute_map(attributes), lambda _k, v: value_text(v))


def attribute_tokens(text_map: Column) -> Column:
    """Key-sorted ``<key length>:<key>=<value>`` tokens; NULL for an empty object.

    Keys sort in binary (code point) order and their length counts code
    points, so ``{"a=b": "c"}`` gives ``3:a=b=c`` and ``{"a": "b=c"}`` gives
    ``1:a=b=c``.
    """
    entries = F.array_sort(F.map_entries(text_map))
    tokens = F.transform(
        entries,
        lambda e: F.concat(F.length(e["key"]).cast("string"), F.lit(":"), e["key"], F.lit("="), e["value"]),
    )
    return F.when(F.size(text_map) > 0, tokens)


def attributes_json(attributes: Column) -> Column:
    """Canonical JSON text of a VARIANT object (keys sorted, escapes decoded)."""
    return F.to_json(attributes)


def attributes_match(text_map: Column, required: dict[str, str]) -> Column:
    """True when every required key is present with exactly the given text."""
    cond = F.lit(True)
    for key, value in required.items():
        cond = cond & (F.element_at(text_map, F.lit(key)) == F.lit(value))
    return F.coalesce(cond, F.lit(False))
