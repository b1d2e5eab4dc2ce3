"""Fuzz tests comparing the text parsers with pure Python references on mutated synthetic inputs."""

import json
import math
import random
import re
from datetime import datetime

from hingeline.functions.times import parse_path_timestamp
from hingeline.operators.images import label_by_path
from hingeline.sources.feature_lines import parse_feature_lines
from hingeline.sources.result_files import parse_result_files
from tests.support import brute_force as plain
from tests.support import otters


def damaged(
    seed_inputs: list[str], tokens: list[str], count: int = 4000
) -> list[tuple[str]]:
    """Generate distinct inputs with up to three random insertions, replacements or deletions."""
    rng, texts = random.Random(0), set()
    while len(texts) < count:
        text = rng.choice(seed_inputs)
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *tokens])
                + text[offset + rng.randrange(3) :]
            )
        texts.add(text)
    return [(text,) for text in sorted(texts)]


def parse_feature_line(body: str, width: int) -> tuple:
    fields = body.split(", ") if body else []
    if not fields:
        return "empty", 0
    if len(fields) < 2 or plain.try_parse_int(fields[1]) is None:
        return "bad_index", len(fields)
    if len(fields) != width + 2:
        return "wrong_width", len(fields)
    if not all(
        plain.DECIMAL_REGEX.fullmatch(text) and math.isfinite(float(text))
        for text in fields[2:]
    ):
        return "bad_value", len(fields)
    return (
        None,
        len(fields),
        fields[0],
        int(fields[1]),
        [float(text) for text in fields[2:]],
    )


def test_parse_feature_lines_matches_reference(spark):
    lines = ["otter, 12, 0.0, 1.5e-3, -7", ", 2147483647, 1e308, .5, 3."]
    bodies = damaged(lines, [*",, ..ee+-09\n\r\t\0xdf٣🐕", ", ", "NaN"])
    parsed_df = parse_feature_lines(otters.frame(spark, bodies, "body string"), 3)
    columns = ("body", "reason", "n_fields", "class_name", "sample_index", "features")
    for body, *actual in parsed_df.select(*columns).collect():
        expected = parse_feature_line(body, 3)
        assert tuple(actual[: len(expected)]) == expected, body


def parse_result_json(body: str) -> tuple[str, list[tuple]]:
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "unreadable", []
    records = document if isinstance(document, list) else [document]
    if not all(isinstance(record, dict) for record in records):
        return "unreadable", []
    values = [
        (
            (
                max_iter
                if type(max_iter) is int and -(2**31) <= max_iter < 2**31
                else None
            ),
            float(error) if type(error) in (int, float) else None,
        )
        for max_iter, error in (
            (record.get("iteration_model"), record.get("error")) for record in records
        )
    ]
    return "array" if isinstance(document, list) else "object", values


def test_parse_result_files_matches_reference(spark):
    record = (
        '{"iteration_model": 214748364, "error": 0.25, "class1": "a\\"", "x": [{}]}'
    )
    tokens = [
        *'{}[]"",: \n\t\f\\.e-+09\'/\0\ufeff',
        "null",
        "NaN",
        "true",
        "{}",
        "[]",
        '""',
    ]
    bodies = damaged(
        [record, f"[{record}]", f"[{{}}, {record}, {{}}]", "[{}]"], tokens, 20_000
    )
    files_df = otters.frame(spark, bodies, "body string").selectExpr(
        "body", "body AS original"
    )
    for row in parse_result_files(files_df).collect():
        values = [(record.iteration_model, record.error) for record in row.records]
        assert (row.shape, values) == parse_result_json(row.original), row.original


def test_label_by_path_matches_reference(spark):
    paths = damaged(
        ["a/red_fox_12.jpg", "b.c/é_2147483647.jpeg"], [*"/._ -+09\n٣🐕\u0301"]
    )
    for path, *labels in label_by_path(
        otters.frame(spark, paths, "image_path string")
    ).collect():
        assert tuple(labels) == plain.parse_path_labels(path), path


def read_stamp(path: str) -> datetime | None:
    match = re.search(r"_(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\.json\Z", path, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_parse_path_timestamp_matches_reference(spark):
    paths = damaged(
        ["a_20240229235959.json", "_10001231000000.json"], [*"0123456789_\n"]
    )
    files_df = otters.frame(spark, paths, "path string")
    for path, timestamp in files_df.select(
        "path", parse_path_timestamp("path")
    ).collect():
        assert timestamp == read_stamp(path), path
