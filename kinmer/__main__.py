"""CLI entry point: `python -m kinmer JOB ...` runs a job, with arguments derived from its function signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kinmer.plans import (
    alignments,
    approximate,
    calibration,
    curation,
    families,
    features,
    homology,
    learning,
    lineage,
    local_search,
    organisms,
    pairs,
    releases,
    revisions,
    study,
    vocabulary,
)
from kinmer.sources import fasta
from kinmer.streaming import intake, matching

JOB_MODULES = (
    study,
    fasta,
    curation,
    vocabulary,
    features,
    homology,
    releases,
    calibration,
    approximate,
    pairs,
    families,
    alignments,
    local_search,
    organisms,
    revisions,
    lineage,
    learning,
    intake,
    matching,
)

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints, which would accumulate in loops and long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state retains every id seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def find_jobs(modules: Sequence[types.ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required scalar parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="kinmer", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            origin = typing.get_origin(parameter.annotation)
            is_tuple_or_union = origin in (tuple, types.UnionType)
            value_type = (
                typing.get_args(parameter.annotation)[0]
                if is_tuple_or_union
                else parameter.annotation
            )
            option = f"--{parameter.name.replace('_', '-')}"
            is_required = parameter.default is inspect.Parameter.empty
            if is_required and origin is tuple:
                subparser.add_argument(
                    option, type=value_type, nargs="+", required=True
                )
            elif is_required:
                subparser.add_argument(parameter.name, type=value_type)
            else:
                subparser.add_argument(
                    option,
                    type=value_type,
                    nargs="+" if origin is tuple else None,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then save its result or show the first rows."""
    jobs = find_jobs(modules)
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    save_path = arguments.pop("save")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kinmer").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"kinmer {name}")
        .config(map=SPARK_SETTINGS)
        .getOrCreate()
    )

    result = jobs[name](spark, **arguments)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
