"""Run a job from the command line or a scheduler."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from driftwatch.jobs import JOBS
from driftwatch.session import build_session
from driftwatch.settings import Settings
from driftwatch.sources.scratch import staging_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return 0

    if args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    try:
        settings = _settings(args.config, args.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftwatch").setLevel(logging.INFO)
    spark = build_session()
    with staging_scope(spark):
        result = JOBS[args.job](spark, args.data_dir, settings)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(truncate=40)
    return 0


def _settings(config_path: Path | None, overrides: Sequence[str]) -> Settings:
    """Build settings for today's run from defaults, then the config file, then CLI overrides."""
    values: dict[str, object] = {}
    if config_path:
        values |= tomllib.loads(config_path.read_text(encoding="utf-8"))
    for override in overrides:
        name, separator, value = override.partition("=")
        if not separator:
            raise ValueError(f"expected NAME=VALUE, not {override!r}")
        values[name] = value
    return Settings.from_mapping(values)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "data_dir", help="folder with the input tables, each as NAME.parquet"
    )
    run_parser.add_argument("--config", type=Path, help="TOML file with settings")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override one setting",
    )
    run_parser.add_argument(
        "--output", help="new folder for the whole result; else its top is printed"
    )
    return parser
