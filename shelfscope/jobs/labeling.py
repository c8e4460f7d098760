"""Label review extracts with a pretrained sentiment model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from shelfscope.jobs.extracts import read_family_extracts
from shelfscope.models.language_model import MODEL_FILE, LanguageModel
from shelfscope.models.text_sentiment import TermWeights, train_classifier
from shelfscope.operators.cleaning import filter_years
from shelfscope.operators.sentiment import SENTIMENT_YEARS
from shelfscope.schemas import REVIEW, extend_schema, project_schema, struct_of
from shelfscope.sources.files import Location
from shelfscope.sources.tables import TableLayout, read_reviews, write_table

# A text is labeled neutral unless either class probability reaches this threshold.
MIN_CONFIDENCE = 0.6

_REVIEW_FIELDS = project_schema(
    REVIEW, "asin", "reviewerID", "reviewTime", "overall", "reviewText"
)
_LABEL_FIELDS = {
    "model": StringType(),
    "p_positive": DoubleType(),
    "sentiment": StringType(),
}

LABELED_EXTRACTS = TableLayout(
    "labeled extracts",
    extend_schema(
        StructType([*struct_of(extract=StringType()), *_REVIEW_FIELDS]), **_LABEL_FIELDS
    ),
    ("extract",),
)


def train_sentiment_model(
    reviews: DataFrame, model_path: str, name: str = TermWeights.name
) -> None:
    """Train a sentiment classifier on star ratings and save it as `name` to a new path."""
    Location.of(reviews.sparkSession, model_path).require_absent()
    replace(train_classifier(reviews), name=name).save(reviews.sparkSession, model_path)


def load_sentiment_model(
    spark: SparkSession, model_path: str
) -> LanguageModel | TermWeights:
    """Load an ONNX export or a model saved by `train_sentiment_model` from a directory."""
    if (Location.of(spark, model_path) / MODEL_FILE).exists():
        return LanguageModel(model_path)
    return TermWeights.load(spark, model_path)


def label_extract(
    extract: DataFrame,
    model_path: str,
    years: tuple[int, int] = SENTIMENT_YEARS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Filter the extract to `years` and add the `model`, `p_positive` and `sentiment` columns.

    Texts with no letters get a null probability and a neutral label.
    """
    p_positive = F.when(F.col("reviewText").rlike(r"\p{L}"), F.col("p_positive"))
    sentiment = (
        F.when(p_positive >= min_confidence, "positive")
        .when(1 - p_positive >= min_confidence, "negative")
        .otherwise("neutral")
    )
    classifier = load_sentiment_model(extract.sparkSession, model_path)
    reviews = filter_years(extract, *years).withColumn("model", F.lit(classifier.name))
    label_columns = {"p_positive": p_positive, "sentiment": sentiment}
    return classifier.with_positive_chance(reviews).withColumns(label_columns)


def label_extracts(
    spark: SparkSession,
    family_extracts_path: str,
    brand_extract_path: str,
    model_path: str,
    output_dir: str,
    years: tuple[int, int] = SENTIMENT_YEARS,
) -> None:
    """Label the extracts' texts as positive or negative and write them partitioned by extract."""
    columns = ["reviewYear", *_REVIEW_FIELDS.names]
    family_reviews = read_family_extracts(spark, family_extracts_path).select(
        "family", *columns
    )
    brand_reviews = read_reviews(spark, brand_extract_path).select(
        F.lit("brand"), *columns
    )
    combined = family_reviews.union(brand_reviews).withColumnRenamed(
        "family", "extract"
    )
    labeled = label_extract(combined, model_path, years, min_confidence=0.5)
    write_table(labeled.drop("reviewYear"), output_dir, LABELED_EXTRACTS)
