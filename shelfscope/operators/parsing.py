"""Strict parsing of JSON lines on the JVM.

Spark's JSON reader accepts trailing text after the closing brace, unpacks top-level arrays and
reports type mismatches as malformed lines. Delivery processing must distinguish these cases.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shelfscope.schemas import extend_schema, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_END_SENTINEL = "_end_of_line"
_STRING = StringType()
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9])*+)([-0-9][-+.0-9eE]*+)'

# Regex of the variant types accepted for each declared type.
_ACCEPTED_TYPES = (
    (IntegralType, "BIGINT"),
    (NumericType, "BIGINT|DECIMAL|DOUBLE"),
    (BooleanType, "BOOLEAN"),
)


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `line` column, adding the fields of `schema` and a `well_formed` flag.

    Field names are case-sensitive and duplicate keys keep the last value. String fields accept any
    value as JSON text; other type mismatches become null. All fields are null unless the line is
    exactly one JSON object. Only lines that fail the fast path are parsed again, field by field.
    """
    # `explode` blocks predicate pushdown, so downstream filters do not each reparse the line.
    parsed = lines.withColumn("_record", F.explode(F.array(_parse_line(schema))))
    well_formed = F.isnotnull("_record").alias("well_formed")
    return parsed.select(*lines.columns, "_record.*", well_formed).drop(_END_SENTINEL)


def well_formed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Apply `parse_records`, dropping malformed records and the raw `line` column."""
    return (
        parse_records(lines, schema).filter("well_formed").drop("well_formed", "line")
    )


def prefilter_lines(lines: DataFrame, number: int) -> DataFrame:
    """Keep lines that may contain `number` as literal or escaped digits, to skip parsing the rest."""
    line = F.col("line")
    return lines.filter(line.contains(str(number)) | line.contains(r"\u003"))


def field_types(lines: DataFrame) -> DataFrame:
    """Return one row per well-formed line and top-level `field`, with its value's `json_type`."""
    # Values are parsed as strings, so prefix every JSON string first to distinguish "12" from 12.
    prefixed_line = F.regexp_replace("line", _JSON_STRING_PATTERN, '"s$1"')
    record = _parse_single_object(prefixed_line, MapType(_STRING, _STRING))
    entries = (
        lines.withColumn("_record", F.explode(F.array(record)))
        .withColumn("_names", F.reverse(F.map_keys("_record")))
        .select("*", F.posexplode("_record").alias("_position", "_name", "_value"))
    )
    last_position = F.size("_names") - F.array_position("_names", F.col("_name"))
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return entries.filter(F.col("_position") == last_position).select(
        *lines.columns,
        F.substr("_name", F.lit(2)).alias("field"),
        json_type.alias("json_type"),
    )


@cache
def _parse_line(schema: StructType) -> Column:
    extended_schema = extend_schema(schema, **{_END_SENTINEL: _STRING})
    return F.coalesce(
        _parse_fast_path(F.col("line"), extended_schema),
        _parse_per_field(F.col("line"), extended_schema),
    )


def _parse_single_object(
    text: Column,
    record_type: DataType,
    transform: Callable[[Column], Column] = lambda record: record,
) -> Column:
    """Parse `text` and apply `transform`; return null unless it is one `record_type` JSON object.

    The text is parsed as the first element of an array, followed by a sentinel. The sentinel is the
    second element only if the object has no trailing content. It is a hash of the line, so the
    input cannot spoof it.
    """
    sentinel = F.concat(F.lit("#"), F.xxhash64("line").cast("string"))
    prefix = F.lit('{"_items":[')
    suffix = F.lit('"}]}')
    wrapped_json = F.concat(
        prefix, text, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, suffix
    )
    envelope_schema = struct_of(_items=ArrayType(record_type), _broken=_STRING)

    def unwrap_record(parsed: Column) -> Column:
        items = parsed["_items"]
        record = F.get(items, 0)
        parsed_sentinel = F.get(items, 1)[_END_SENTINEL]
        is_well_formed = F.isnull(parsed["_broken"]) & (F.size(items) == 2)
        return F.when(
            is_well_formed & (parsed_sentinel == sentinel) & F.isnotnull(record),
            transform(record),
        )

    # Bind the result to a lambda argument so the text is parsed once, not once per reference.
    return F.transform(
        F.array(F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_record,
    )[0]


def _parse_fast_path(line: Column, schema: StructType) -> Column:
    """Parse `line`; return null on a type mismatch or if a string may be a reformatted number."""

    def reject_reformatted_numbers(record: Column) -> Column:
        string_values = F.array(
            *(record[field.name] for field in schema if field.dataType == _STRING)
        )
        return F.when(
            ~F.exists(string_values, _may_be_reformatted_number).eqNullSafe(True),
            record,
        )

    return _parse_single_object(line, schema, reject_reformatted_numbers)


def _may_be_reformatted_number(text: Column) -> Column:
    """Check whether `text` may be a number that the parser reformatted.

    The parser turns 10000000.0 into 1.0E7, -0 into 0, and 1e999 into "Infinity" with quotes.
    """
    # Digits sort between "-" and ":" in ASCII.
    is_decimal = text.between("-", ":") & text.contains(".")
    return is_decimal | text.isin("0", '"Infinity"', '"-Infinity"')


def _parse_per_field(line: Column, schema: StructType) -> Column:
    string_schema = StructType([field for field in schema if field.dataType == _STRING])
    variant_fields = {
        field.name: VariantType() for field in schema if field.dataType != _STRING
    }

    def parse_record(raw_strings: Column) -> Column:
        def cast_fields(record: Column) -> Column:
            values = (
                _cast_field(record[f.name], raw_strings, f).alias(f.name)
                for f in schema
            )
            return F.struct(*values)

        return _parse_single_object(
            line, extend_schema(schema, **variant_fields), cast_fields
        )

    # Quote numbers so that string fields preserve their original formatting.
    numbers_quoted = F.regexp_replace(line, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return F.transform(
        F.array(F.from_json(numbers_quoted, string_schema)), parse_record
    )[0]


def _cast_field(value: Column, raw_strings: Column, field: StructField) -> Column:
    data_type = field.dataType
    if data_type == _STRING:
        return F.when(
            _may_be_reformatted_number(value), raw_strings[field.name]
        ).otherwise(value)
    for type_class, type_pattern in _ACCEPTED_TYPES:
        if isinstance(data_type, type_class):
            return F.when(
                F.schema_of_variant(value).rlike(f"^({type_pattern})"),
                value.try_cast(data_type),
            )
    return value.try_cast(data_type)
