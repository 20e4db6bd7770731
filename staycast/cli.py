"""Command-line interface: ``staycast <job> <data_dir> [options]``. Options map to the job's keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from staycast.models.trainer import Settings
from staycast.plans import (
    datasets,
    deliveries,
    evaluation,
    extracts,
    profiles,
    quality,
    readings,
    run_logs,
    scoring,
    series,
    studies,
    training,
)
from staycast.session import start_session
from staycast.sources.cache import CACHE_SETTING
from staycast.streaming import extracts as extract_streams
from staycast.streaming import monitoring
from staycast.streaming import readings as reading_streams

_MODULES = (
    *(
        extracts,
        readings,
        series,
        datasets,
        training,
        studies,
        scoring,
        evaluation,
        run_logs,
        quality,
        profiles,
    ),
    *(deliveries, extract_streams, reading_streams, monitoring),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staycast", description="Forecast the hours left in a hospital stay."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder of Parquet tables or CSV extracts"
        )
        subparser.add_argument(
            "--save_as",
            help="write the returned rows to this new Parquet table; else show a few",
        )
        subparser.add_argument(
            "--cache_dir",
            help="where typed copies of CSV extracts are kept between runs",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "cache_dir":
                _add_options(subparser, parameter)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    hint = parameter.annotation
    default = parameter.default
    help_text = "default: %(default)s"
    if hint is Settings:
        for name, value in asdict(default).items():
            parser.add_argument(
                f"--{name}", type=type(value), default=value, help=help_text
            )
    elif hint is bool:
        parser.add_argument(
            f"--{parameter.name}",
            action=argparse.BooleanOptionalAction,
            default=default,
        )
    elif get_origin(hint) is tuple:
        parser.add_argument(
            f"--{parameter.name}",
            type=get_args(hint)[0],
            nargs="+",
            default=default,
            help=help_text,
        )
    else:
        value_type = get_args(hint)[0] if isinstance(hint, UnionType) else hint
        parser.add_argument(
            f"--{parameter.name}", type=value_type, default=default, help=help_text
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on the cluster configured by ``spark-submit``, or locally."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_as = options.pop("save_as")
    cache_dir = options.pop("cache_dir")
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = Settings(
            **{name: options.pop(name) for name in asdict(Settings())}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    result_df = job(
        start_session(settings={CACHE_SETTING: cache_dir} if cache_dir else None),
        **options,
    )
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show()
