"""Schema definitions and validation for the inputs and the cleaned tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema`, overriding the types of existing columns and appending new ones."""
    return struct_of(**{field.name: field.dataType for field in schema} | types)


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


RAW_PRODUCT = struct_of(
    asin=_STRING, title=_STRING, brand=_STRING, main_cat=_STRING, price=_STRING
)
PRODUCT = extend_schema(RAW_PRODUCT, price=DoubleType())

RAW_REVIEW = struct_of(
    asin=_STRING,
    overall=DoubleType(),
    reviewText=_STRING,
    reviewTime=_STRING,
    reviewerID=_STRING,
    reviewerName=_STRING,
    summary=_STRING,
    unixReviewTime=LongType(),
    verified=BooleanType(),
    vote=_STRING,
)
REVIEW = extend_schema(
    RAW_REVIEW,
    reviewTime=DateType(),
    reviewYear=IntegerType(),
    reviewMonth=IntegerType(),
)
IMAGE = StructField("image", _STRING_ARRAY)

DELIVERED_LINE = struct_of(
    line_id=LongType(), delivered_at=TimestampNTZType(), line=_STRING
)
LEXICON = struct_of(word=_STRING, weight=LongType())
ASPECT_TERM = struct_of(term=_STRING, aspect=_STRING)
FAMILY_RULE = struct_of(
    family=_STRING, main_cat=_STRING, brand=_STRING, effect=_STRING, term=_STRING
)
EXTRACT_REQUEST = struct_of(request_id=LongType(), main_cat=_STRING, brand=_STRING)

MONTH_KEY = ("reviewYear", "reviewMonth")
BRAND_KEY = ("main_cat", "brand")
PRODUCT_KEY = ("asin",)
REVIEW_KEY = ("asin", "reviewerID")

# Maps each declared type to the source types that can be widened to it.
_WIDENS_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def quoted(name: str) -> Column:
    """Return the top-level column `name`, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Validate `df` against `schema`, widening narrower types and keeping extra columns.

    Raises a single `SchemaError`, prefixed with `label`, that lists all validation errors.
    """
    actual_types = dict(df.dtypes)
    errors, widened_columns = [], {}
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual == "void" or actual in _WIDENS_FROM.get(expected, ()):
            widened_columns[field.name] = _widen(
                quoted(field.name), actual, field.dataType
            )
        elif actual != expected:
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{label}: " + "; ".join(errors))
    return df.withColumns(widened_columns) if widened_columns else df


def _widen(column: Column, source_type: str, target_type: DataType) -> Column:
    if source_type == "timestamp":
        # A plain cast would use the session time zone; delivery times are stored in UTC.
        epoch = F.lit("1970-01-01").cast(target_type)
        return F.timestamp_add("MICROSECOND", F.unix_micros(column), epoch)
    return column.cast(target_type)
