"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

import inspect
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spendstrata.config import DEFAULTS, Settings
from spendstrata.errors import DataError, MissingOutputError, TooLargeError
from spendstrata.jobs import jobs
from spendstrata.sources.workspace import Workspace

OPTION_HELP = {
    "strict": "fail if any row is rejected",
    "force": "decide anew even if the saved decision is current",
    "seed": "seed of the main fit or draw",
    "n_starts": "K-Means starts per fit",
    "max_iterations": "most iterations per start",
    "tolerance": "summed squared move of the centres at which a fit has converged",
    "sweep_ks": "segment counts to score",
    "candidate_ks": "segment counts to test for stability and to choose among",
    "stability_seeds": "seeds whose fits are compared",
    "n_bootstraps": "resamples to refit on",
    "stability_threshold": "mean adjusted Rand index that a stable count reaches",
    "k": "number of segments",
    "width": "length of a usable vector",
    "count": "accounts per segment",
    "min_ratio": "least ratio of the nearest to the second nearest distance",
    "top_fraction": "fraction of a segment's accounts that count as its top spenders",
    "base_year": "the year that the spend table describes",
    "files_per_batch": "most files in one micro-batch",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, save its result under the job's name in the output directory, and show its first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, source, output_dir, n_preview_rows = (
        options.pop(name) for name in ("job", "input", "output_dir", "show")
    )
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    if "settings" in parameters:
        try:
            options["settings"] = Settings(
                **{name: _list_to_tuple(options.pop(name)) for name in asdict(DEFAULTS)}
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendstrata").setLevel(logging.INFO)
    workspace = Workspace(_get_spark_session(job.__name__), output_dir)
    try:
        result = workspace.save(
            f"results/{job.__name__}", job(workspace.spark, source, **options)
        )
    except (AnalysisException, DataError, MissingOutputError, TooLargeError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    result.show(n_preview_rows, truncate=40)
    print(f"Saved to {workspace.location(f'results/{job.__name__}')}")
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spendstrata",
        description="Spend-based account segmentation as Spark jobs.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "input",
        help="CSV files" if "path" in parameters else "the folder of the input tables",
    )
    parser.add_argument(
        "output_dir",
        help="the folder for the result and all other tables that the job writes",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }
    if settings := defaults.pop("settings", None):
        defaults |= asdict(settings)
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
        else:
            parser.add_argument(
                flag,
                type=float if isinstance(default, float) else int,
                nargs="+" if isinstance(default, tuple) else None,
                default=default,
                metavar="N",
                help=f"{OPTION_HELP[name]} (default: %(default)s)",
            )


def _list_to_tuple(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value


def _get_spark_session(job_name: str) -> SparkSession:
    """Return the session configured by ``spark-submit``. Local mode defaults shuffle partitions to the core count."""
    spark = SparkSession.builder.appName(f"spendstrata {job_name}").getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(partitions_key, None) is None:
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
