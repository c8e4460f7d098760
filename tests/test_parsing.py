"""Test strict JSON Lines parsing. The malformed and mistyped lines are synthetic."""

import json
import random
from datetime import date

from pyspark.sql.types import StructType

from shelfscope.operators.deliveries import rejected_lines, schema_drift
from shelfscope.operators.parsing import field_types, parse_records
from shelfscope.schemas import IMAGE, RAW_REVIEW
from tests.support import lines, product, review, rows, table


def parse_column(spark, column: str, *raw_lines: str) -> list:
    lines_df = table(spark, "line string", [(line,) for line in raw_lines])
    parsed_df = parse_records(lines_df, StructType([*RAW_REVIEW, IMAGE]))
    return [record[column] for record in parsed_df.collect()]


def parse_field_values(spark, field: str, *values: str) -> list:
    return parse_column(spark, field, *(f'{{"{field}": {value}}}' for value in values))


def test_line_must_be_exactly_one_json_object(spark):
    malformed = [
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "7",
        '{"asin": "A"',
        '{"asin": "A"} x',
        "{}{}",
        "{},{}",
    ]
    malformed += [
        "{'asin': 'A'}",
        '{"overall": NaN}',
        '{"asin": "A",}',
        '{"other": [1,}',
        "{}]}",
    ]
    malformed += ['{"asin":"A"},{"_end_of_line":""}]} junk']
    assert not any(parse_column(spark, "well_formed", *malformed))
    assert all(
        parse_column(
            spark, "well_formed", "{}", ' {"asin": "A"}\r', '{"overall": "five"}'
        )
    )


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    raw_lines = (
        '{"ASIN": "A"}',
        '{"asin": "A", "asin": "B"}',
        '{"asin": "A", "asin": null}',
    )
    assert parse_column(spark, "asin", *raw_lines) == [None, "B", None]


def test_string_field_preserves_non_string_values_as_raw_json(spark):
    raw_values = [
        "12",
        "12.50",
        "1e3",
        "10000000.0",
        "-0.00001",
        "true",
        "[1,2]",
        '{"a":null}',
    ]
    raw_values += ["1e999", "-1E+999", "-0", "0"]
    assert parse_field_values(spark, "vote", *raw_values) == raw_values
    edge_cases = (
        '{"vote":1.50,"style":{"vote":2.5}}',
        r'{"summary":"a \" 7","vote":1.50,"x":"2"}',
    )
    assert parse_column(spark, "vote", *edge_cases) == ["1.50", "1.50"]
    assert parse_field_values(spark, "vote", '"12.50"', json.dumps("é😀")) == [
        "12.50",
        "é😀",
    ]


def test_type_mismatches_in_non_string_fields_become_null(spark):
    assert parse_field_values(spark, "overall", "4", "4.5", '"4"', "true", "[4]") == [
        4,
        4.5,
        *[None] * 3,
    ]
    assert parse_field_values(spark, "unixReviewTime", "7", "7.5", '"7"', "9" * 30) == [
        7,
        *[None] * 3,
    ]
    assert parse_field_values(spark, "verified", "false", '"true"', "1") == [
        False,
        None,
        None,
    ]
    assert parse_field_values(spark, "image", '["a", null]', '"a"', "{}") == [
        ["a", None],
        None,
        None,
    ]


def test_type_mismatch_does_not_affect_subsequent_fields(spark):
    assert parse_column(
        spark, "asin", '{"overall": {"asin": "inner"}, "asin": "A"}'
    ) == ["A"]


def parse_json_object(line: str) -> dict | None:
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def test_parsing_matches_python_json_on_fuzzed_lines(spark):
    rng = random.Random(1)
    valid_line = json.dumps(
        review(image=["a", "b"], style={"Size:": [1, None]}, verified=True, vote="2")
    )

    def corrupt(line: str) -> str:
        start = rng.randrange(len(line) + 1)
        fragment = rng.choice(
            [*'{}[]",:\\ \t0.-e', "", "null", '"asin"', '"overall": 1,', '", "']
        )
        return line[:start] + fragment + line[start + rng.choice([0, 1, 1, 3, 200]) :]

    fuzzed_lines = [
        corrupt(rng.choice([valid_line, corrupt(valid_line)])) for _ in range(5_000)
    ]
    lines_df = table(spark, "line string", [(line,) for line in set(fuzzed_lines)])
    for row in parse_records(lines_df, StructType([*RAW_REVIEW, IMAGE])).collect():
        record = parse_json_object(row.line)
        assert row.well_formed == (record is not None), row.line
        rating = (record or {}).get("overall")
        asin = (record or {}).get("asin")
        assert row.overall == (
            rating if type(rating) in (int, float) else None
        ), row.line
        assert row.asin == asin or json.loads(row.asin) == asin, row.line
    expected = {
        (line, name) for line in fuzzed_lines for name in parse_json_object(line) or {}
    }
    assert rows(field_types(lines_df), "line", "field") == sorted(expected)


def test_field_types_distinguish_strings_from_other_json_types(spark):
    line = r'{"a": "12", "b": 12, "c": "\"[", "d": [], "e": {"x": 1}, "f": true, "g": 1, "g": null}'
    expected_types = [
        "string",
        "number",
        "string",
        "array",
        "object",
        "boolean",
        "null",
    ]
    result_df = field_types(table(spark, "line string", [(line,)]))
    assert rows(result_df, "field", "json_type") == list(zip("abcdefg", expected_types))


def test_rejected_lines_report_first_matching_reason(spark):
    products = [
        product(),
        "oops",
        product(main_cat=None, brand=""),
        product(main_cat="", brand=""),
    ]
    reviews = [review(), review(reviewTime="unknown")]
    source_dfs = (
        lines(
            spark,
            *((line_id, "2018-01-01", line) for line_id, line in enumerate(records)),
        )
        for records in (products, reviews)
    )
    assert rows(rejected_lines(*source_dfs), "source", "line_id", "reason") == [
        ("products", 1, "malformed"),
        ("products", 2, "no_category"),
        ("products", 3, "no_brand"),
        ("reviews", 1, "no_date"),
    ]


def test_schema_drift_reports_first_seen_date(spark):
    reviews_df = lines(
        spark,
        (1, "2018-03-01T23:59", {"overall": "five", "mood": 1}),
        (2, "2018-04-01", {"overall": "four"}),
        (3, "2018-01-01", {"overall": None}),
    )
    assert rows(schema_drift(lines(spark), reviews_df).drop("source")) == [
        ("mood", "number", 1, date(2018, 3, 1), "extra"),
        ("overall", "null", 1, date(2018, 1, 1), "ok"),
        ("overall", "string", 2, date(2018, 3, 1), "mistyped"),
    ]
