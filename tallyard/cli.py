"""CLI for the three raw-file batch jobs, incremental loads, file streams and named queries."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyard.catalog import get_named_queries
from tallyard.plans.articles.job import rank_dump
from tallyard.plans.clusters import points, seeds
from tallyard.plans.clusters.fitting import StoppingCriteria
from tallyard.plans.clusters.job import ClusteringJob
from tallyard.plans.diaries import report
from tallyard.plans.diaries.activities import AS_CODED_RULES, RULE_SETS
from tallyard.plans.loads import loading
from tallyard.session import session_builder
from tallyard.sinks.store import Store
from tallyard.sources.article_dump import PREFIX_LENGTH, SUFFIX_LENGTH
from tallyard.sources.languages import DEFAULT_NAMES, Languages
from tallyard.sources.lines import read_lines, stream_lines
from tallyard.sources.survey_files import read_survey_files
from tallyard.streaming.articles import start_ranking
from tallyard.streaming.questions import start_ingest
from tallyard.streaming.target import StreamTarget

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Print the error and return 1 if its input or parameters are invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        options.command(options)
    except (ValueError, AnalysisException) as error:
        print(f"tallyard: {error}", file=sys.stderr)
        return 1
    return 0


def _rank_languages(options: argparse.Namespace) -> None:
    """Index an article dump by language, and rank the languages."""
    languages = Languages(options.languages)
    offsets = _offsets(options)
    result = rank_dump(
        _get_spark(), options.dump, languages, options.index, options.strict, **offsets
    )
    _write_or_show(result.ranking, options.output)


def _cluster_questions(options: argparse.Namespace) -> None:
    """Cluster the questions in a posting export by language and best answer."""
    criteria = StoppingCriteria(options.threshold, options.max_rounds)
    languages = Languages(options.languages)
    job = ClusteringJob(
        languages,
        options.spread,
        options.clusters,
        criteria,
        options.seed,
        options.strict,
    )
    if options.check_only:
        lines = read_lines(_get_spark(), options.export, "the posting export")
        _write_or_show(job.check_input(lines), options.output)
        return
    result = job.run(_get_spark(), options.export)
    print(result.report())
    if options.output:
        _write_or_show(result.clusters, options.output)


def _time_use_report(options: argparse.Namespace) -> None:
    """Report mean daily hours by working status, sex and age from CSV files."""
    averages = report.build_report_from_files(
        _get_spark(), options.files, RULE_SETS[options.rules]
    )
    print(report.report_text(averages))
    if options.output:
        _write_or_show(averages, options.output)


def _load(options: argparse.Namespace) -> None:
    """Incrementally load new raw files into a store and quarantine invalid lines."""
    reader, loader = {
        "articles": (read_lines, partial(loading.load_articles, **_offsets(options))),
        "postings": (read_lines, loading.load_postings),
        "diaries": (read_survey_files, loading.load_survey),
    }[options.kind]
    stats = loader(
        Store(_get_spark(), options.store),
        reader(_get_spark(), options.files),
        options.strict,
    )
    print(f"{stats.files} files, {stats.lines} lines, {stats.quarantined} quarantined")


def _watch_folder(options: argparse.Namespace) -> None:
    """Stream dump or export files from a directory to update the ranking or postings."""
    lines = stream_lines(_get_spark(), options.folder, options.batch_bytes)
    target = StreamTarget(options.target, options.interval)
    if options.kind == "ranking":
        languages = Languages(options.languages)
        start_ranking(lines, target, languages, **_offsets(options)).awaitTermination()
    else:
        start_ingest(lines, target).awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    query = get_named_queries()[options.query]
    params = dict(options.set)
    valid_params = list(inspect.signature(query).parameters)[2:]
    if unknown := sorted(params.keys() - valid_params):
        raise ValueError(
            f"{options.query} has no parameter {unknown[0]}; it takes {valid_params}"
        )
    _write_or_show(query(_get_spark(), options.data_dir, **params), options.output)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:<36}{query.__doc__.splitlines()[0]}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _offsets(options: argparse.Namespace) -> dict[str, int]:
    return {"head": options.head, "tail": options.tail}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _parse_key_value(text: str) -> tuple[str, object]:
    key, value = text.split("=", 1)
    try:
        return key, json.loads(value)
    except json.JSONDecodeError:
        return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyard", description=__doc__)
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log counts and center moves"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    common_args = {
        "--languages": {
            "nargs": "+",
            "default": DEFAULT_NAMES,
            "help": "the names, in list order",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on bad input instead of leaving it out",
        },
        "--output": {"help": "a new folder to write the result to, as Parquet"},
    }
    dump_args = {
        "--head": {
            "type": int,
            "default": PREFIX_LENGTH,
            "help": "characters before a dump's title",
        },
        "--tail": {
            "type": int,
            "default": SUFFIX_LENGTH,
            "help": "characters after a dump's text",
        },
    }

    def add_command(name: str, handler: Callable, *flags: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flags:
            subparser.add_argument(flag, **(common_args | dump_args)[flag])
        return subparser.add_argument

    add_arg = add_command("rank-languages", _rank_languages, *common_args, *dump_args)
    add_arg("dump", help="a text file or a folder of them")
    add_arg("--index", help="a new folder to keep the index in")

    add_arg = add_command("cluster-questions", _cluster_questions, *common_args)
    add_arg("export", help="a text file or a folder of them")
    add_arg(
        "--spread",
        type=int,
        default=points.SPREAD,
        help="the distance between languages",
    )
    add_arg(
        "--clusters",
        type=int,
        default=seeds.CLUSTERS,
        help="a multiple of the language count",
    )
    add_arg(
        "--threshold",
        type=float,
        default=StoppingCriteria.threshold,
        help="stop under this shift",
    )
    add_arg(
        "--max-rounds",
        type=int,
        default=StoppingCriteria.max_rounds,
        help="stop here at the latest",
    )
    add_arg("--seed", type=int, default=seeds.SEED, help="decides the start centers")
    add_arg(
        "--check-only",
        action="store_true",
        help="only list what --strict would fail on",
    )

    add_arg = add_command("time-use-report", _time_use_report, "--output")
    add_arg("files", help="a CSV file or a folder of them")
    add_arg(
        "--rules",
        choices=RULE_SETS,
        default=AS_CODED_RULES.name,
        help="how to group the activities",
    )

    add_arg = add_command("load", _load, "--strict", *dump_args)
    add_arg("kind", choices=["articles", "postings", "diaries"])
    add_arg("files", help="a raw file or a folder of them")
    add_arg("store", help="the folder of the stored tables")

    add_arg = add_command("watch", _watch_folder, "--languages", *dump_args)
    add_arg("kind", choices=["ranking", "postings"])
    add_arg("folder", help="where the files arrive")
    add_arg("target", help="the folder for the checkpoint and the tables")
    add_arg("--interval", help='such as "1 minute"; without it, catch up and stop')
    add_arg("--batch-bytes", type=int, help="about how much to read per batch")

    add_arg = add_command("run", _run, "--output")
    add_arg("query", choices=get_named_queries(), metavar="query")
    add_arg("data_dir", help="the folder of the input tables")
    add_arg("--set", type=_parse_key_value, nargs="+", default=[], metavar="NAME=VALUE")

    add_command("list", _list_queries)
    return parser
