"""CLI to run a job, write a submission file, rank jobs, or train and apply saved models."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from reelmood.catalog import JOBS
from reelmood.launcher import run_job_from_files, run_job_from_tables
from reelmood.plans.staged_jobs import SAVED_MODELS, submit_from_saved, train_and_save
from reelmood.plans.submissions import (
    LEADERBOARD,
    grade_jobs_and_submit,
    submit_from_files,
)
from reelmood.session import build_session
from reelmood.sources.tables import SCHEMAS, Tables

SUBMITTING_JOBS = sorted(name for name, job in JOBS.items() if job.submits)
# Job-specific options, mapped to the reason reported when a job does not support them.
JOB_OPTION_ERRORS = {
    "workers": "learns no embedding",
    "forget_after": "remembers no repeats",
}


def main(argv: Sequence[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    parser = _build_parser()
    options = parser.parse_args(["run", *argv] if JOBS.keys() & argv[:1] else argv)
    for name in _get_job_options(options):
        if not JOBS[options.job].accepts(name):
            flag = f"--{name.replace('_', '-')}"
            parser.error(
                f"{options.job} {JOB_OPTION_ERRORS[name]}, so it takes no {flag}"
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmood").setLevel(logging.INFO)
    tables = Tables(build_session(options.master), options.input, dict(options.table))
    try:
        options.action(tables, options)
    except (FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))


def _get_job_options(options: argparse.Namespace) -> dict[str, int | str]:
    return {
        name: value
        for name, value in vars(options).items()
        if name in JOB_OPTION_ERRORS and value
    }


def _run(tables: Tables, options: argparse.Namespace) -> None:
    run_job = run_job_from_tables if options.parquet else run_job_from_files
    run_job(
        tables.spark, tables, options.output, options.job, **_get_job_options(options)
    )


def _train(tables: Tables, options: argparse.Namespace) -> None:
    print(
        train_and_save(tables.spark, tables, options.output, options.models).folder.path
    )


def _score(tables: Tables, options: argparse.Namespace) -> None:
    submit_from_saved(tables.spark, tables, options.output, options.models)


def _submit(tables: Tables, options: argparse.Namespace) -> None:
    paths = options.labeled, options.test, options.submission, options.unlabeled
    submit_from_files(tables, options.job, *paths)
    print(options.submission)


def _evaluate(tables: Tables, options: argparse.Namespace) -> None:
    ranking_df = grade_jobs_and_submit(
        tables.spark, tables, options.output, options.jobs
    )
    ranking_df.orderBy("rank").show(len(options.jobs), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_named_path,
        metavar="NAME=PATH",
        help="read one table from elsewhere, such as word_vectors from a learned embedding",
    )
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )

    parser = argparse.ArgumentParser(
        prog="reelmood",
        description="Review sentiment jobs. Before a job's name, the word 'run' may be left out.",
        epilog="jobs:\n"
        + "\n".join(f"  {n}\n      {JOBS[n].purpose}" for n in sorted(JOBS)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True)

    run_cmd = commands.add_parser("run", parents=[common], help="run a job on a folder")
    run_cmd.set_defaults(action=_run)
    run_cmd.add_argument("job", choices=sorted(JOBS), metavar="job")
    run_cmd.add_argument(
        "input", help="folder with labeled/, test/, unlabeled/ and the word tables"
    )
    run_cmd.add_argument("output", help="folder for results; give it again to resume")
    run_cmd.add_argument(
        "--parquet", action="store_true", help="the folder holds reviews as tables"
    )
    run_cmd.add_argument(
        "--workers", type=int, help="how many tasks share an embedding's training"
    )
    run_cmd.add_argument(
        "--forget-after",
        metavar="INTERVAL",
        help="how long a stream remembers rows to tell repeats, such as '30 days'",
    )

    for name, action, help_text in [
        ("train", _train, "fit models on the labelled reviews and save them"),
        ("score", _score, "write submissions for the test reviews from saved models"),
    ]:
        model_cmd = commands.add_parser(name, parents=[common], help=help_text)
        model_cmd.set_defaults(action=action)
        model_cmd.add_argument("input", help="folder of the tables")
        model_cmd.add_argument(
            "output", help="folder for the models and their submissions"
        )
        model_cmd.add_argument(
            "--models", nargs="+", choices=SAVED_MODELS, default=list(SAVED_MODELS)
        )

    submit_cmd = commands.add_parser(
        "submit", parents=[common], help="from two files to one CSV file"
    )
    submit_cmd.set_defaults(action=_submit)
    submit_cmd.add_argument("job", choices=SUBMITTING_JOBS, metavar="job")
    submit_cmd.add_argument("labeled", help="tab-separated id, sentiment, review")
    submit_cmd.add_argument("test", help="tab-separated id, review")
    submit_cmd.add_argument("submission", help="the file to write")
    submit_cmd.add_argument(
        "--unlabeled", help="more reviews, for jobs that learn an embedding"
    )
    submit_cmd.add_argument(
        "--words", dest="input", default=".", help="folder of the word tables"
    )

    grade_cmd = commands.add_parser(
        "grade", parents=[common], help="rank jobs and submit the best"
    )
    grade_cmd.set_defaults(action=_evaluate)
    grade_cmd.add_argument(
        "input", help="folder of the tables, with labelled deliveries as answers"
    )
    grade_cmd.add_argument("output", help="folder for results")
    grade_cmd.add_argument(
        "--jobs", nargs="+", choices=SUBMITTING_JOBS, default=LEADERBOARD, metavar="JOB"
    )
    return parser


def _parse_named_path(option: str) -> tuple[str, str]:
    name, _, path = option.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of: {', '.join(SCHEMAS)}"
        )
    return name, path


if __name__ == "__main__":
    main()
