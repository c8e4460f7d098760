"""End-to-end tests for every CLI command, chained into typical workflows."""

import json
import shlex

import pytest

from shelfscope.cli import main
from shelfscope.jobs.incremental import read_report
from shelfscope.sources.tables import read_products, read_reviews
from tests.odd_dataset import write_dataset
from tests.support import write_json_lines, lines, product, review, rows

PRODUCTS = [
    product(price="$1,299"),
    product("E", "Amazon Devices", "Amazon", title="Echo"),
]
REVIEWS = [
    review(image=["a.jpg"]),
    review("E", reviewTime="1 1, 2017", reviewText="Great"),
]
TABLE_ARGS = "-m ./products -r ./reviews"
LINE_ARGS = "--product-lines ./product_lines --review-lines ./review_lines"
LEXICON_ARGS = "--lexicon ./data/sentiment_lexicon.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Set up inputs and both tables, and provide a command runner that returns the last argument."""

    def run_command(command: str, exit_code: int = 0) -> str:
        argv = shlex.split(command.replace("./", f"{tmp_path}/"))
        assert main(argv) == exit_code
        return argv[-1]

    write_json_lines(tmp_path / "products.json.gz", *PRODUCTS)
    write_json_lines(tmp_path / "reviews.json", *REVIEWS)
    write_dataset(
        tmp_path / "data",
        raw_products=PRODUCTS,
        raw_reviews=REVIEWS,
        sentiment_lexicon=[("great", 2)],
        aspect_terms=[
            dict(term="great", aspect="praise"),
            dict(term="late", aspect="delivery"),
        ],
        family_rules=[("speakers", None, None, "include", "Echo")],
        extract_requests=[(4, "Toys", "Acme")],
    )
    deliveries = {
        "product_lines": product(price="$2"),
        "review_lines": review(reviewerID="new"),
    }
    for name, record in deliveries.items():
        delivery_df = lines(spark, (1, "2018-03-01", record), (2, "2018-03-01", ""))
        delivery_df.coalesce(1).write.parquet(str(tmp_path / name))
    run_command("ingest-products -i ./products.json.gz --thousands -o ./products")
    run_command("ingest-reviews -i ./reviews.json -o ./reviews")
    return run_command


def test_builds_reports_from_separately_ingested_years(spark, run, tmp_path):
    for year in (2017, 2018):
        run(f"ingest-reviews -i ./reviews.json -y {year} -o ./years/{year}")
    merged_path = run("consolidate -p ./years -o ./merged")
    run("compact -r ./merged --file-mb 1")
    assert rows(read_reviews(spark, merged_path), "asin", "image") == [
        ("A", ["a.jpg"]),
        ("E", None),
    ]
    run("reports -m ./products -r ./merged -o ./reports")
    top_spender = json.loads(
        (tmp_path / "reports" / "top_10_most_spent_reviewers.json").read_text()
    )
    assert top_spender == {"reviewerId": "R", "expenditure": 1309.0}


def test_extract_and_sentiment_commands(spark, run, tmp_path):
    def run_and_read(command: str, *columns: str) -> list[tuple]:
        return rows(spark.read.parquet(run(command)), *columns)

    assert run_and_read(f"device-extracts {TABLE_ARGS} -o ./devices", "family") == [
        ("echo",)
    ]
    assert run_and_read(
        f"brand-extract {TABLE_ARGS} -c Toys -b Acme -o ./brand", "asin"
    ) == [("A",)]
    rules_cmd = (
        f"rule-extracts {TABLE_ARGS} --rules ./data/family_rules.parquet -o ./rules"
    )
    assert run_and_read(rules_cmd, "family") == [("speakers",)]
    requests_cmd = f"requested-extracts {TABLE_ARGS} --requests ./data/extract_requests.parquet -o ./asked"
    assert run_and_read(requests_cmd, "request_id") == [(4,)]
    summary_cmd = f"summarize-sentiment --extract ./devices {LEXICON_ARGS} --years 2016 2017 -o ./summary"
    assert run_and_read(summary_cmd) == [("echo", "positive", 1, 1.0)]
    summary_cmd = (
        f"summarize-sentiment --extract ./brand {LEXICON_ARGS} --by brand -o ./by-brand"
    )
    assert run_and_read(summary_cmd) == [("Acme", "neutral", 1, 1.0)]

    samples = enumerate([("Great", 5), ("Awful", 1)] * 20)
    train_reviews = [
        review(reviewText=f"{word} {n}", overall=stars) for n, (word, stars) in samples
    ]
    write_json_lines(tmp_path / "examples.json", *train_reviews)
    run("ingest-reviews -i ./examples.json -o ./examples")
    run("train-sentiment -r ./examples -o ./model")
    label_cmd = "label-sentiment --extract ./devices --model ./model -o ./labels"
    assert run_and_read(label_cmd, "family", "sentiment") == [("echo", "positive")]
    label_extracts_cmd = "label-extracts --families ./devices --extract ./brand --model ./model -o ./both"
    assert ("E", "positive") in run_and_read(label_extracts_cmd, "asin", "sentiment")


def test_search_and_dense_core_commands(spark, run):
    run("build-index -r ./reviews -o ./index")
    results_path = run(
        "search --index ./index --searches ./data/aspect_terms.parquet -o ./found"
    )
    assert rows(spark.read.parquet(results_path), "aspect", "place", "asin") == [
        ("praise", 1, "E")
    ]
    for min_degree, expected in (1, [("A",), ("E",)]), (2, []):
        core_path = run(
            f"dense-core -r ./reviews --partners {min_degree} --replace -o ./core"
        )
        assert rows(read_reviews(spark, core_path), "asin") == expected


def test_stream_enrichment_uses_streamed_price(spark, run):
    landing_args = "--landing ./review_lines --product-landing ./product_lines"
    run(f"stream-enrichment {landing_args} -m ./products -o ./enriched")
    export_path = run("export --kind stream-enrichment --store ./enriched -o ./now")
    assert rows(spark.read.parquet(export_path), "asin", "price") == [("A", 2.0)]


def test_incremental_load_commands(spark, run):
    assert (
        spark.read.parquet(run(f"quarantine {LINE_ARGS} -o ./quarantine")).count() == 2
    )
    run(f"start-sales-report {TABLE_ARGS} -o ./report")
    report_df = read_report(spark, run(f"update-sales-report {LINE_ARGS} -o ./report"))
    assert rows(report_df, "count", "sales") == [(1, 10.0), (2, 4.0)]
    products_path = run("upsert-products --product-lines ./product_lines -m ./products")
    assert rows(read_products(spark, products_path), "price") == [(2.0,), (10.0,)]
    reviews_path = run("upsert-reviews --review-lines ./review_lines -r ./reviews")
    assert read_reviews(spark, reviews_path).count() == 3


def test_streaming_commands(spark, run, tmp_path):
    spark.read.parquet(f"{tmp_path}/data/raw_reviews.parquet").write.parquet(
        f"{tmp_path}/raw"
    )
    assert (
        read_reviews(
            spark, run("stream-ingest --landing ./review_lines -o ./new")
        ).count()
        == 1
    )
    for command, input_args, expected_count in [
        ("stream-ratings", "--landing ./review_lines", 1),
        ("stream-lateness", "--landing ./review_lines --late-lines ./late", 1),
        ("stream-sales", "--landing ./raw -m ./products", 2),
        ("stream-sessions", "--landing ./raw", 2),
        ("stream-alerts", f"--landing ./raw -m ./products {LEXICON_ARGS}", 4),
    ]:
        run(f"{command} {input_args} -o ./{command}")
        export_path = run(
            f"export --kind {command} --store ./{command} -o ./{command}-now"
        )
        assert spark.read.parquet(export_path).count() == expected_count


def test_full_refresh(spark, run):
    dump_args = "--product-dump ./products.json.gz --review-dump ./reviews.json"
    output_dir = run(
        f"full-refresh {dump_args} {LEXICON_ARGS} -c Toys -b Acme -o ./refresh"
    )
    summary_df = spark.read.parquet(f"{output_dir}/device_sentiment_summary")
    assert rows(summary_df) == [("echo", "positive", 1, 1.0)]
    counts_path = run("query --name category_count --data ./refresh -o ./counts")
    assert rows(spark.read.parquet(counts_path), "main_cat") == [
        ("Amazon Devices",),
        ("Toys",),
    ]


def test_named_query_prints_or_writes_without_overwriting(spark, run, capsys):
    command = "query --name category_count --data ./data"
    run(command)
    assert "Amazon Devices" in capsys.readouterr().out
    assert spark.read.parquet(run(f"{command} -o ./counts")).count() == 2
    run(f"{command} -o ./counts", exit_code=1)
    assert capsys.readouterr().err.endswith("counts already exists\n")


@pytest.mark.parametrize(
    "command",
    ["", "brand-extract -m a -r b -c Toys -o c", "query --name nothing --data a"],
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2
