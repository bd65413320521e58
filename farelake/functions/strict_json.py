"""Strict, schema-based JSON parsing for inputs of any size. For duplicate keys, the last value is used.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input is wrapped as
``{"value": text, <sentinel>: null}``: it is a single JSON value if the result has exactly these two keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generated randomly per process so it cannot collide with input data.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEY_OR_STRING_PATTERN = r'"(?:((?:[^"\\]++|\\.)*+)"(?=\s*+:)|(?:[^"\\]++|\\.)*+")'


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one complete JSON value of that type.

    Missing or mistyped struct fields are null. The string type accepts any value and returns its JSON text.
    """

    def unwrap(parsed: Column) -> Column:
        return F.when(
            F.map_keys(parsed) == F.lit(["value", _END_SENTINEL]), parsed["value"]
        )

    wrapped = F.concat(F.lit('{"value":'), text, F.lit(f',"{_END_SENTINEL}":null}}'))
    # Bind the result to a lambda variable so the JSON is parsed once for both references.
    return F.transform(
        F.array(
            F.from_json(wrapped, f"map<string, {data_type}>", _STRICT_JSON_OPTIONS)
        ),
        unwrap,
    )[0]


def strict_array_length(text: Column) -> Column:
    """Return the array length, or null unless ``text`` is exactly one complete JSON array."""
    return F.array_size(parse_strict_json(text, "array<string>"))


def parse_object_array(
    text: Column, object_type: str, member: str | None = None
) -> Column:
    """Parse a JSON array of objects, either top-level or under the key ``member``. Non-object elements become null.

    Any other input returns null. Spark rejects the whole array if one element is not an object, so the fallback
    parses element by element, using a copy with emptied string values to identify the objects.
    """

    def parse_array(json_text: Column, element_type: str) -> Column:
        if member is None:
            return parse_strict_json(json_text, f"array<{element_type}>")
        return parse_strict_json(
            json_text, f"struct<`{member}`: array<{element_type}>>"
        )[member]

    def parse_object(element: Column, masked_element: Column) -> Column:
        return F.when(
            masked_element.startswith("{"),
            F.from_json(element, object_type, _STRICT_JSON_OPTIONS),
        )

    masked_elements = parse_array(
        F.regexp_replace(text, _KEY_OR_STRING_PATTERN, '"$1"'), "string"
    )
    return F.coalesce(
        parse_array(text, object_type),
        F.zip_with(parse_array(text, "string"), masked_elements, parse_object),
    )


def variant_to_number(variant: Column, data_type: str) -> Column:
    """Cast a numeric variant to ``data_type``. Strings return null, even if they contain a number."""
    type_name = F.substring_index(F.schema_of_variant(variant), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), variant.try_cast(data_type)
    )
