"""Command-line interface with one subcommand per public function in `shelfscope.commands`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import shelfscope
from shelfscope import commands
from shelfscope.plans.catalog import named_queries, public_functions
from shelfscope.schemas import SchemaError
from shelfscope.session import session_builder
from shelfscope.sources.tables import UnfinishedChangeError

_OPTION_HELP = {
    "source": "JSON-lines file or folder, plain or gzip",
    "out": "where to write",
    "products": "the product table",
    "reviews": "the review table",
    "category": "cleaned category, compared exactly",
    "brand": "brand, compared exactly",
    "year": "load or reload only this year of the table",
    "parent": "folder that holds the yearly datasets",
    "replace": "set an existing output aside instead of refusing it",
    "full_alt": "read the whole alt text of a category that is an image tag",
    "thousands": "accept prices with thousands separators",
    "extra_fields": "fields to keep beside the declared ones (default: %(default)s)",
    "file_mb": "file size to aim for (default: %(default)s)",
    "rules": "Parquet table of family, main_cat, brand, effect and term",
    "requests": "Parquet table of request_id, main_cat and brand",
    "lexicon": "Parquet table of word and weight",
    "extract": "a written extract",
    "by": "columns to group by, such as main_cat brand (default: family)",
    "years": "first and last year (default: %(default)s)",
    "model": "folder of a trained model or of an ONNX export",
    "product_dump": "product JSON lines",
    "review_dump": "review JSON lines",
    "product_lines": "Parquet table of line_id, delivered_at and line",
    "review_lines": "Parquet table of line_id, delivered_at and line",
    "landing": "folder in which Parquet files arrive",
    "every": "keep running at this interval, such as '5 minutes', instead of only catching up",
    "late_lines": "where to keep the late lines",
    "kind": "the job that keeps the result",
    "store": "that job's output",
    "name": "one of: %(choices)s",
    "data": "dataset folder",
    "partners": "least products per reviewer and reviewers per product (default: %(default)s)",
    "index": "output of build-index",
    "searches": "Parquet table of aspect and term",
    "matches": "reviews per search (default: %(default)s)",
    "model_name": "what labeled rows call the model (default: %(default)s)",
    "families": "the written family extracts",
    "product_landing": "folder in which Parquet files of product lines arrive",
}
_SHORT_FLAGS = {
    "source": "-i",
    "out": "-o",
    "products": "-m",
    "reviews": "-r",
    "category": "-c",
    "brand": "-b",
    "year": "-y",
    "parent": "-p",
}
_OPTION_KWARGS = {
    "year": {"type": int},
    "file_mb": {"type": int},
    "partners": {"type": int},
    "matches": {"type": int},
    "years": {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "by": {"nargs": "+"},
    "kind": {"choices": commands.RESULT_READERS},
    "name": {"choices": sorted(named_queries()), "metavar": "NAME"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscope", description=shelfscope.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, command in public_functions(commands).items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flags = filter(None, [_SHORT_FLAGS.get(name), f"--{_to_kebab_case(name)}"])
    if default is parameter.empty:
        kwargs = {"required": True}
    elif default is False:
        kwargs = {"action": "store_true"}
    else:
        kwargs = {"default": default}
    parser.add_argument(
        *flags, help=_OPTION_HELP[name], **kwargs, **_OPTION_KWARGS.get(name, {})
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On a path or schema error, print a one-line message and return 1."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = session_builder(
        f"shelfscope {_to_kebab_case(command.__name__)}"
    ).getOrCreate()
    try:
        command(spark, **options)
    except (OSError, AnalysisException, SchemaError, UnfinishedChangeError) as error:
        print(f"shelfscope: {error}", file=sys.stderr)
        return 1
    return 0
