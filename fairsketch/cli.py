"""Command-line interface: ``python -m fairsketch <job> ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fairsketch.jobs import clustering
from fairsketch.jobs.analysis import ANALYSES, run_analysis
from fairsketch.jobs.heavy_hitters import run_heavy_hitters
from fairsketch.jobs.reconciliation import run_reconciliation
from fairsketch.jobs.site_selection import select_sites_for_files
from fairsketch.jobs.sketch_recovery import run_sketch_recovery

MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job; argument names match the job's parameters."""
    parser = argparse.ArgumentParser(prog="fairsketch")
    subparsers = parser.add_subparsers(required=True, title="jobs")

    def add_job(name: str, job: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=_get_help_summary(job), description=_get_help_summary(job)
        )
        command.set_defaults(job=job)
        command.add_argument("--output", required=True, help="folder for the results")
        return command

    for name, job in (
        ("audit", clustering.run_fairness_audit),
        ("compare", clustering.run_fair_vs_standard),
    ):
        command = add_job(name, job)
        command.add_argument("path", help="point file or folder of point files")
        command.add_argument(
            "min_partitions",
            type=_make_min_int_parser(1),
            help="least number of partitions",
        )
        command.add_argument(
            "k", type=_make_min_int_parser(1), help="number of centers"
        )
        command.add_argument(
            "max_iter", type=_make_min_int_parser(0), help="most training iterations"
        )
        command.add_argument("--seed", type=_make_min_int_parser(0), default=0)
        command.add_argument(
            "--dimension", type=_make_min_int_parser(1), help="inferred if left out"
        )

    for name, job in (
        ("generate", clustering.run_generator),
        ("experiment", clustering.run_scale_experiment),
    ):
        command = add_job(name, job)
        command.add_argument("n", type=_make_min_int_parser(0), help="number of points")
        command.add_argument("k", type=_make_min_int_parser(2), help="number of blobs")
        command.add_argument("--seed", type=int, default=0)
        if name == "experiment":
            command.add_argument(
                "max_iter",
                type=_make_min_int_parser(0),
                help="most training iterations",
            )

    command = add_job("heavy-hitters", run_heavy_hitters)
    command.add_argument("source", help="folder of text files, or socket://host:port")
    command.add_argument(
        "threshold", type=_make_min_int_parser(1), help="number of items to read"
    )
    command.add_argument(
        "depth", type=_make_min_int_parser(1), help="rows of each sketch"
    )
    command.add_argument(
        "width", type=_make_min_int_parser(1), help="buckets in each row"
    )
    command.add_argument("k", type=_make_min_int_parser(1), help="number of top items")
    command.add_argument(
        "--follow", action="store_true", help="wait for more files to arrive"
    )
    command.add_argument(
        "--timeout", type=float, help="seconds to wait on a live source"
    )
    command.add_argument(
        "--files-per-batch",
        type=_make_min_int_parser(1),
        help="files to take at a time",
    )

    command = add_job("recover", run_sketch_recovery)
    command.add_argument(
        "source", help="folder of text files with lines of item,weight"
    )
    command.add_argument(
        "share", type=float, help="share of the tail from which an item is heavy"
    )
    command.add_argument(
        "--outliers",
        type=_make_min_int_parser(0),
        default=10,
        help="items outside the tail",
    )

    command = add_job("sites", select_sites_for_files)
    command.add_argument("path", help="point file or folder of point files")
    command.add_argument("center_sets", help="Parquet table of center sets")
    command.add_argument("set_name", help="the set of permitted sites")
    command.add_argument(
        "k", type=_make_min_int_parser(1), help="number of sites to choose"
    )

    command = add_job("reconcile", run_reconciliation)
    command.add_argument(
        "left", help="Parquet table whose extra copies count as surplus"
    )
    command.add_argument("right", help="Parquet table to compare it with")
    command.add_argument(
        "columns", nargs="+", help="integer columns that make up a row"
    )

    command = add_job("analysis", run_analysis)
    command.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of those listed below"
    )
    command.add_argument("data_dir", help="folder of Parquet tables")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {_get_help_summary(analysis)}"
        for name, analysis in ANALYSES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its first rows; the full result is written to the output directory."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    builder = SparkSession.builder.appName("fairsketch").config(
        "spark.ui.enabled", "false"
    )
    job(builder.getOrCreate(), **arguments).show(MAX_DISPLAY_ROWS, truncate=False)


def _get_help_summary(function: Callable) -> str:
    return (function.__doc__ or "").partition("\n")[0].replace("``", "")


def _make_min_int_parser(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer
