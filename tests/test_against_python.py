"""Differential tests of the strict parsers against Python's own, on thousands of deliberately corrupted inputs."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from farelake.functions.parsing import PLAIN_LINE_PATTERN, parse
from farelake.operators.frames import local_rows
from farelake.plans.loads.json_files import explode_array_records
from farelake.plans.quality.files import check_json_arrays
from farelake.streaming.rides import JSON_FIELDS, validate_json_messages
from tests.support import ride, collect_sorted_rows, evaluate_expression

JSON_FRAGMENTS = [*'{}[],:"\\ \t\n-+.e09é', "null", "true", "NaN", ",null", "]]", "//"]


def make_corrupted_copies(
    originals: list[str], fragments: list[str], count: int = 4000
) -> list[str]:
    """Return copies with up to two short insertions, deletions or replacements, biased towards either end."""
    rng, texts = Random(8), []
    for text in rng.choices(originals, k=count):
        for _ in range(rng.randrange(3)):
            pos = rng.choice((0, len(text), *rng.choices(range(len(text) + 1), k=4)))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.choice((0, 0, 1, 3)) :]
            )
        texts.append(text)
    return texts


def parse_strict_json(text: str) -> object:
    """Parse standard JSON, returning None if it is invalid. ``parse_constant=int`` rejects NaN and Infinity."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def expected_rejection_reason(payload: str) -> str | None:
    record = parse_strict_json(payload)
    if not isinstance(record, dict):
        return "not_object" if payload else "empty"
    if any(record.get(key) is None for key in JSON_FIELDS):
        return "missing_field"
    allowed_types = {"bigint": (int,), "double": (int, float)}
    has_valid_types = all(
        type(record[key]) in allowed_types[data_type]
        for key, data_type in JSON_FIELDS.items()
    )
    return None if has_valid_types else "wrong_type"


def reference_cast(text: str, data_type: str) -> object:
    if data_type == "timestamp_ntz":
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (
            timestamp
            if timestamp.replace(tzinfo=None).isoformat(" ", "seconds") == text
            else None
        )
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
        return None
    if data_type == "bigint":
        return None if "." in text else int(text)
    return (
        float(text)
        if data_type == "double"
        else Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_message_rejection_reasons_match_python(spark):
    payloads = make_corrupted_copies(
        [ride(), ride(note={"a": [1, "}"]}), ride(trip_distance=2)], JSON_FRAGMENTS
    )
    validated_df = validate_json_messages(
        local_rows(spark, zip(payloads), "payload string").repartition(2)
    )
    assert dict(collect_sorted_rows(validated_df, "payload", "reason")) == {
        payload: expected_rejection_reason(payload) for payload in payloads
    }


def test_json_array_records_match_python(spark):
    originals = [
        '[{"a": "1"}, {"A": "],", "b": null}]',
        '[1, null, {"a": "x"}]',
        " [] ",
    ]
    texts = set(make_corrupted_copies(originals, JSON_FRAGMENTS))
    files_df = local_rows(
        spark, zip(texts, texts), "file_name string, json_text string"
    ).repartition(2)
    arrays = {
        text: value
        for text in texts
        if isinstance(value := parse_strict_json(text), list)
    }

    counts = collect_sorted_rows(
        check_json_arrays(files_df).filter("is_array"), "file_name", "record_count"
    )
    assert dict(counts) == {text: len(items) for text, items in arrays.items()}
    object_rows = {
        (text, pos)
        for text in arrays
        for pos, item in enumerate(arrays[text])
        if type(item) is dict
    }
    malformed_rows = {(text, None) for text in texts - arrays.keys()}
    assert (
        set(
            collect_sorted_rows(
                explode_array_records(files_df, ["a"]), "file_name", "position"
            )
        )
        == object_rows | malformed_rows
    )


@pytest.mark.parametrize(
    "data_type", ["bigint", "double", "decimal(18,2)", "timestamp_ntz"]
)
def test_field_casts_match_python(spark, data_type):
    originals = (
        ["2020-02-29 23:59:59"]
        if data_type == "timestamp_ntz"
        else ["12", "-0.355", " 7. "]
    )
    texts = make_corrupted_copies(originals, [*"0169 .:-+eYNTd\t٣"])
    value_col = F.col("value")
    values = evaluate_expression(
        spark,
        parse(value_col, data_type, plain=value_col.rlike(PLAIN_LINE_PATTERN)),
        texts,
    )
    assert dict(zip(texts, values)) == {
        text: reference_cast(text, data_type) for text in texts
    }
