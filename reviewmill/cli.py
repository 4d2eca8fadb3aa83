"""Command-line interface. Each job, stream and report is a subcommand with options derived from its signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reviewmill import schemas
from reviewmill.jobs import (
    conform,
    layers,
    loading,
    publishing,
    scoring,
    storage,
    training,
)
from reviewmill.jobs.run import Run, RunFailed
from reviewmill.operators.neural import load_onnx_classifier
from reviewmill.operators.sentiment import SentimentModel
from reviewmill.plans import (
    market,
    quality,
    ratings,
    reconciliation,
    scraping,
    sentiment,
    stores,
    text,
    topics,
)
from reviewmill.plans.brand import load_default_model
from reviewmill.session import build_session
from reviewmill.settings import DEFAULT_STUDY, Industry, Study
from reviewmill.sources.inputs import (
    FORMATS,
    ConflictingInputError,
    Inputs,
    Location,
    MissingInputError,
)
from reviewmill.sources.readers import SchemaError
from reviewmill.streaming import reviews as review_streams
from reviewmill.streaming import totals as total_streams
from reviewmill.streaming.landing import AVAILABLE_NOW, TriggerConfig

_JOBS = (
    conform,
    loading,
    scoring,
    training,
    layers,
    publishing,
    storage,
    review_streams,
    total_streams,
)
_REPORTS = (
    quality,
    reconciliation,
    ratings,
    market,
    stores,
    scraping,
    text,
    sentiment,
    topics,
)

COMMANDS: dict[str, Callable[..., Any]] = {
    name.replace("_", "-"): getattr(module, name)
    for module in (*_JOBS, *_REPORTS)
    for name in module.__all__
}


def _parse_location(option: str) -> tuple[str, Location]:
    dataset, _, location = option.partition("=")
    file_format, _, path = location.partition(":")
    if dataset not in schemas.INPUTS or file_format not in FORMATS or not path:
        raise argparse.ArgumentTypeError(
            f"datasets are {', '.join(schemas.INPUTS)}; formats are {', '.join(FORMATS)}"
        )
    return dataset, Location(path, file_format)


def _parse_industry(option: str) -> Industry:
    return Industry(
        **{field: tuple(keywords) for field, keywords in json.loads(option).items()}
    )


def _parse_string_list(option: str) -> list[str]:
    return option.split(",") if option else []


# Parameters that map to a single CLI option of the same name, as (value parser, help text).
_SIMPLE_OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "as_of": (date.fromisoformat, "the day to look back from, as YYYY-MM-DD"),
    "buckets": (
        int,
        "how many buckets a new table gets; 0 for a table without fingerprints",
    ),
    "by": (_parse_string_list, "comma-separated columns to group by"),
    "cap_bytes": (int, "the most that the rows of one file may take in memory"),
    "chunks": (int, "how many separately committed chunks to work in"),
    "conformed": (
        json.loads,
        'JSON: the Parquet datasets to publish, such as {"g_reviews": "/conformed/g"}',
    ),
    "css_class": (str, "the class to look for"),
    "csv": (str, "the export to load"),
    "database": (str, "the catalog's database; without it, the current one"),
    "datasets": (_parse_string_list, "comma-separated dataset names"),
    "day": (
        date.fromisoformat,
        "the first day whose feed items are taken, as YYYY-MM-DD",
    ),
    "first_day": (date.fromisoformat, "the first day to take, as YYYY-MM-DD"),
    "first_test_year": (int, "reviews from this year on are held out"),
    "g_csv": (str, "the export of the G review table"),
    "industry": (
        _parse_industry,
        'JSON, such as {"include": ["pizza"], "exclude": ["oven"]}',
    ),
    "last_day": (date.fromisoformat, "the last day to take, as YYYY-MM-DD"),
    "limit_bytes": (int, "files larger than this are split"),
    "look_back_days": (int, "the months that so many days touch are covered"),
    "max_km": (float, "the greatest distance that still matches"),
    "max_tokens": (int, "the longest input that the network takes"),
    "min_pieces": (int, "about how many files to write at least"),
    "min_share": (float, "the least share of all occurrences"),
    "model_folder": (str, "where the model is saved"),
    "n": (int, "how many to list"),
    "n_topics": (int, "how many topics to find"),
    "names": (
        json.loads,
        'JSON: other table names, such as {"g_reviews": "map_reviews"}',
    ),
    "now": (datetime.fromisoformat, "the time to put in the audit log"),
    "out": (str, "the folder to write into"),
    "pattern": (str, "a regular expression to find in categories"),
    "selection": (json.loads, 'JSON, such as {"year": [2021], "source": ["G"]}'),
    "share": (float, "the limit as a share of the largest file"),
    "size": (int, "how many terms the vocabulary has"),
    "source": (str, "G or Y; without it, both"),
    "stars": (float, "the one rating to keep"),
    "stop_after": (int, "end the run after so many chunks"),
    "stop_words": (
        _parse_string_list,
        "comma-separated words to use in place of the lexicon's",
    ),
    "stores": (_parse_string_list, "comma-separated store ids"),
    "table": (str, "the name of the table"),
    "tables": (_parse_string_list, "comma-separated names of catalog tables"),
    "tag": (str, "the tag to look for"),
    "target_stars": (float, "the mean rating that a store should reach"),
    "warehouse": (str, "the warehouse's root folder"),
    "y_csv": (str, "the export of the Y review table"),
    "y_prefix": (str, "what precedes a store id in Y's addresses"),
    "y_suffix": (str, "what follows it"),
}


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., Any]) -> None:
    params = inspect.signature(command).parameters
    if "data" in params or "model" in params:
        parser.add_argument(
            "--data", metavar="FOLDER", help="holds the datasets as <name>.parquet"
        )
        parser.add_argument(
            "--input",
            type=_parse_location,
            action="append",
            default=[],
            metavar="NAME=FORMAT:PATH",
        )
    if "study" in params:
        parser.add_argument("--brand", default=DEFAULT_STUDY.brand)
        years = DEFAULT_STUDY.first_year, DEFAULT_STUDY.last_year
        parser.add_argument(
            "--years", type=int, nargs=2, default=years, metavar=("FIRST", "LAST")
        )
        parser.add_argument(
            "--g-states",
            type=json.loads,
            default=DEFAULT_STUDY.g_states,
            help="JSON: code to name",
        )
        parser.add_argument(
            "--y-states",
            type=json.loads,
            default=DEFAULT_STUDY.y_states,
            help="JSON: code to name",
        )
    if "model" in params:
        model_group = parser.add_mutually_exclusive_group()
        model_group.add_argument(
            "--trained-model",
            metavar="FOLDER",
            help="score with what train-sentiment-model saved",
        )
        model_group.add_argument(
            "--onnx-model",
            metavar="FOLDER",
            help="score with model.onnx and tokenizer.json",
        )
    if "with_feeds" in params:
        parser.add_argument(
            "--with-feeds", action=argparse.BooleanOptionalAction, default=True
        )
    if "pace" in params:
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, e.g. '5 minutes'",
        )
    for name, param in params.items():
        if name in _SIMPLE_OPTIONS:
            value_parser, help_text = _SIMPLE_OPTIONS[name]
            flag = "--" + name.replace("_", "-")
            required = param.default is param.empty
            parser.add_argument(
                flag,
                type=value_parser,
                required=required,
                default=param.default,
                help=help_text,
            )
    if inspect.signature(command).return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet instead of a preview",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="reviewmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        docstring = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            command,
        )
    return parser


def _build_command_kwargs(
    spark: SparkSession, command: Callable[..., Any], options: argparse.Namespace
) -> dict[str, Any]:
    params = inspect.signature(command).parameters

    def build_inputs() -> Inputs:
        return Inputs(options.data, dict(options.input))

    def load_model() -> SentimentModel | None:
        if options.onnx_model:
            return load_onnx_classifier(spark, options.onnx_model)
        if options.trained_model:
            return training.load_trained_model(spark, options.trained_model)
        # Commands with an optional model fall back to the lexicon themselves, and only if there are rows to score.
        return (
            None
            if params["model"].default is None
            else load_default_model(spark, build_inputs())
        )

    factories = {
        "data": build_inputs,
        "model": load_model,
        "study": lambda: Study(
            options.brand, *options.years, options.g_states, options.y_states
        ),
        "pace": lambda: TriggerConfig(options.files_per_batch, options.interval),
        "with_feeds": lambda: options.with_feeds,
    }
    simple_kwargs = {
        name: getattr(options, name) for name in params if name in _SIMPLE_OPTIONS
    }
    return simple_kwargs | {
        name: factory() for name, factory in factories.items() if name in params
    }


def run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command to completion and return the exit code."""
    command = COMMANDS[options.command]
    try:
        result = command(spark, **_build_command_kwargs(spark, command, options))
        if isinstance(result, Run):
            result.raise_on_failure()
        elif not isinstance(result, DataFrame):
            result.awaitTermination()
        elif options.save:
            result.write.parquet(options.save)
        else:
            result.show()
    except (RunFailed, MissingInputError, ConflictingInputError, SchemaError) as error:
        print(f"{options.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse and run the command in `argv`, which defaults to `sys.argv[1:]`."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewmill").setLevel(logging.INFO)
    return run_command(build_session(), options)
