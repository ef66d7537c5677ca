"""Command-line interface with one subcommand per job. Inputs ending in .csv are read as CSV, all others as Parquet."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from takeup.functions.names import MissingColumnError
from takeup.operators.calibration import Recalibration
from takeup.operators.classifiers import Candidate, standard_candidates
from takeup.operators.diagnostics import run_checks, run_sql_checks, standard_checks
from takeup.operators.evaluation import labelled_scores
from takeup.plans.audit import reproduce_training
from takeup.plans.backlog import BacklogScorer
from takeup.plans.campaign import write_target_list
from takeup.plans.current_scores import CurrentScores
from takeup.plans.end_to_end import run_all
from takeup.plans.load import load_extracts
from takeup.plans.prepare import run_preparation
from takeup.plans.report import DATASET, MODEL, VALIDATION, write_score_log_report
from takeup.plans.score import Scorer, load_scorer, run_scoring
from takeup.plans.train import run_training
from takeup.plans.workspace import Workspace
from takeup.session import build_session
from takeup.settings import DEFAULTS, Settings
from takeup.sources import files
from takeup.sources.csv import write_csv
from takeup.sources.extracts import CUSTOMER_EXTRACT, Extracts, read_extract_lines
from takeup.sources.tables import read_input
from takeup.streaming import extracts, matching, monitors, scoring
from takeup.streaming.runner import StreamOutput, read_landing

_OPTIONS = {
    "extracts": {"nargs": "+", "help": "CSV files, folders or globs"},
    "input": {"help": "customer table"},
    "train": {"help": "labelled training table"},
    "copy": {"help": "the rows of the training table, stored in any other way"},
    "oot": {"help": "later, out-of-time table"},
    "feed": {"help": "table of dated deliveries, or their landing folder for a stream"},
    "outcomes": {
        "help": "table of reported responses, or their landing folder for a stream"
    },
    "scores": {
        "help": "table of labelled scores, or their landing folder for a stream"
    },
    "tables": {
        "nargs": "+",
        "metavar": "NAME=PATH",
        "help": "the tables that the checks refer to",
    },
    "checks": {"help": "JSON file that maps each check's name to its SQL"},
    "model": {"help": "saved champion, or scorecard table"},
    "workspace": {"help": "folder through which the jobs hand over"},
    "output": {"help": "folder to write to"},
    "schemas": {
        "help": "JSON file that maps 'feed', 'outcomes' or 'scores' to the stream's schema in DDL"
    },
    "interval": {
        "required": False,
        "help": "keep running, e.g. '5 minutes'; by default stop when caught up",
    },
    "candidates": {
        "required": False,
        "nargs": "+",
        "choices": [candidate.name for candidate in standard_candidates()],
        "help": "by default all of them",
    },
}


def _scorer(spark: SparkSession, args: Namespace) -> Scorer:
    return load_scorer(spark, args.model, args.settings)


def _select_candidates(args: Namespace) -> list[Candidate]:
    return [
        c
        for c in standard_candidates()
        if not args.candidates or c.name in args.candidates
    ]


def _write_result(df: DataFrame, args: Namespace) -> str:
    folder = files.new_run_folder(args.output)
    write_csv(df, folder)
    return folder


def _read_landing_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_landing(
        spark, getattr(args, name), files.read_json(spark, args.schemas)[name]
    )


def _stream_output(args: Namespace) -> StreamOutput:
    return StreamOutput(args.output, args.interval)


def load(spark: SparkSession, args: Namespace) -> str:
    """Load CSV extracts into a typed table, overwriting the previous load and quarantining malformed lines."""
    result = load_extracts(read_extract_lines(spark, args.extracts), args.output)
    return f"{result.table.count()} lines loaded, {result.quarantine.count()} rejected"


def validate(spark: SparkSession, args: Namespace) -> str:
    """Report invalid lines in CSV extracts, with the location and reason for each."""
    return _write_result(
        Extracts(read_extract_lines(spark, args.extracts)).faults().hint("rebalance"),
        args,
    )


def diagnose(spark: SparkSession, args: Namespace) -> str:
    """Run the standard diagnostics on a raw customer table."""
    df = read_input(spark, args.input)
    return _write_result(
        run_checks(df, standard_checks(df, args.settings)).findings, args
    )


def check(spark: SparkSession, args: Namespace) -> str:
    """Run named, user-defined SQL checks. A failing check is reported without stopping the others."""
    for name, _, path in (table_spec.partition("=") for table_spec in args.tables):
        read_input(spark, path).createOrReplaceTempView(name)
    return _write_result(
        run_sql_checks(spark, files.read_json(spark, args.checks)).hint("rebalance"),
        args,
    )


def prepare(spark: SparkSession, args: Namespace) -> str:
    """Run diagnostics and fit preprocessing on the training table, then write both prepared datasets."""
    return run_preparation(
        Workspace(spark, args.workspace), args.train, args.oot, args.settings
    )


def train(spark: SparkSession, args: Namespace) -> str:
    """Fit the candidate models on the prepared data, save the champion, and write a report."""
    return run_training(
        Workspace(spark, args.workspace), _select_candidates(args)
    ).folder


def score(spark: SparkSession, args: Namespace) -> str:
    """Score a raw table with a saved model, and write a report if the table has labels."""
    return run_scoring(
        Workspace(spark, args.workspace), args.model, args.input, args.settings
    ).folder


def score_extracts(spark: SparkSession, args: Namespace) -> str:
    """Score CSV extracts, parsing each file with its own header and quarantining malformed lines."""
    result = run_scoring(
        Workspace(spark, args.workspace),
        args.model,
        args.input,
        args.settings,
        CUSTOMER_EXTRACT,
    )
    return f"{result.quarantine.count()} lines rejected\n{result.folder}"


def audit(spark: SparkSession, args: Namespace) -> str:
    """Check reproducibility: train on a table and its copy, and report each candidate's maximum score difference."""
    paths = args.train, args.copy, args.oot
    scores_df = reproduce_training(
        Workspace(spark, args.workspace),
        *paths,
        _select_candidates(args),
        args.settings,
    )
    diff_df = scores_df.selectExpr(
        MODEL, "abs(proba_first - proba_again) AS difference"
    )
    return str(dict(sorted(diff_df.groupBy(MODEL).max("difference").collect())))


def recalibrate(spark: SparkSession, args: Namespace) -> str:
    """Fit a calibration mapping on each model's logged validation scores, save it, and apply it to all scores."""
    scores_df = read_input(spark, args.scores)
    validation_df = labelled_scores(
        scores_df.filter(scores_df[DATASET] == VALIDATION),
        [MODEL],
        settings=args.settings,
    )
    return _write_result(
        Recalibration.fit(validation_df, [MODEL], f"{args.output}/mapping").transform(
            scores_df
        ),
        args,
    )


def run(spark: SparkSession, args: Namespace) -> str:
    """Prepare, train and score in sequence, skipping completed stages."""
    return run_all(
        Workspace(spark, args.workspace),
        args.train,
        args.oot,
        _select_candidates(args),
        args.settings,
    )


def report(spark: SparkSession, args: Namespace) -> str:
    """Select the champion model from logged scores and write its report."""
    result = write_score_log_report(
        read_input(spark, args.scores), args.output, args.settings
    )
    return result.folder if result else "no validation scores to report on"


def backlog(spark: SparkSession, args: Namespace) -> str:
    """Score pending deliveries, writing each to its own folder."""
    return f"{len(BacklogScorer(read_input(spark, args.feed), _scorer(spark, args), args.output).score())} deliveries scored"


def upsert(spark: SparkSession, args: Namespace) -> str:
    """Score deliveries and upsert them into the table of current customer scores."""
    scorer = _scorer(spark, args)
    merged_df = CurrentScores(spark, args.output, scorer.settings).upsert(
        scorer.score(read_input(spark, args.feed))
    )
    return f"{merged_df.count()} customers"


def responses(spark: SparkSession, args: Namespace) -> str:
    """Merge reported responses into the table of current scores, and refresh its metrics."""
    current_scores = CurrentScores(spark, args.output, args.settings)
    current_scores.merge_responses(read_input(spark, args.outcomes))
    return str(current_scores.metrics.read().first().asDict())


def campaign(spark: SparkSession, args: Namespace) -> str:
    """Write a contact list of the top decile of currently eligible customers by score."""
    folder, _ = write_target_list(
        read_input(spark, args.feed), _scorer(spark, args), args.output
    )
    return folder


def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV extracts as they arrive in the landing folder, processing each file exactly once."""
    extracts.load_landing_extracts(
        spark, args.feed, _stream_output(args)
    ).awaitTermination()


def stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score deliveries as they arrive, processing each row exactly once."""
    scoring.score_feed(
        _read_landing_table(spark, args, "feed"),
        _scorer(spark, args),
        _stream_output(args),
    ).awaitTermination()


def stream_leads(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running count of likely responders per branch."""
    feed_df = _read_landing_table(spark, args, "feed")
    scoring.count_branch_leads(
        feed_df, _scorer(spark, args), _stream_output(args)
    ).awaitTermination()


def stream_match(spark: SparkSession, args: Namespace) -> None:
    """Join scored offers to responses reported within 30 days."""
    feed_df = _read_landing_table(spark, args, "feed")
    outcomes_df = _read_landing_table(spark, args, "outcomes")
    matching.match_responses(
        feed_df, outcomes_df, _scorer(spark, args), _stream_output(args)
    ).awaitTermination()


def stream_diagnose(spark: SparkSession, args: Namespace) -> None:
    """Track the standard diagnostics per extraction date."""
    monitors.monitor_feed(
        _read_landing_table(spark, args, "feed"), _stream_output(args), args.settings
    ).awaitTermination()


def stream_confusion(spark: SparkSession, args: Namespace) -> None:
    """Track each model's daily confusion matrix, precision and recall."""
    scores_df = _read_landing_table(spark, args, "scores")
    monitors.monitor_confusion(
        scores_df, _stream_output(args), settings=args.settings
    ).awaitTermination()


def stream_auc(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running estimate of each model's AUC and KS statistic."""
    scores_df = _read_landing_table(spark, args, "scores")
    monitors.monitor_separation(
        scores_df, _stream_output(args), settings=args.settings
    ).awaitTermination()


_COMMANDS = {
    load: "extracts output",
    validate: "extracts output",
    diagnose: "input output",
    check: "tables checks output",
    prepare: "train oot workspace",
    train: "workspace candidates",
    score: "model input workspace",
    score_extracts: "model input workspace",
    audit: "train copy oot workspace candidates",
    recalibrate: "scores output",
    run: "train oot workspace candidates",
    report: "scores output",
    backlog: "feed model output",
    upsert: "feed model output",
    responses: "outcomes output",
    campaign: "feed model output",
    stream_load: "feed output interval",
    stream_score: "feed schemas model output interval",
    stream_leads: "feed schemas model output interval",
    stream_match: "feed outcomes schemas model output interval",
    stream_diagnose: "feed schemas output interval",
    stream_confusion: "scores schemas output interval",
    stream_auc: "scores schemas output interval",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="takeup", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        for name in options.split():
            sub.add_argument(f"--{name}", **{"required": True, **_OPTIONS[name]})
        sub.add_argument(
            "--settings",
            help="JSON file with column names and thresholds that differ from the defaults",
        )
        sub.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit status 1 if an input or model is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("takeup").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.settings = (
            Settings.from_json(files.read_json(spark, args.settings))
            if args.settings
            else DEFAULTS
        )
        result = args.command(spark, args)
    except (FileNotFoundError, MissingColumnError, ValueError) as error:
        print(f"takeup: {error}", file=sys.stderr)
        return 1
    if result:
        print(result)
    return 0
