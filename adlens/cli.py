"""Command-line interface for listing, describing and running queries."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException

from adlens.catalog import QUERIES, TOPICS, Query, Topics
from adlens.session import build_session
from adlens.sources.tables import SchemaError, date_range

_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": False},
    # Use RFC 4180 quoting. Don't trim whitespace: it is significant in names and month labels.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries(topics)
        return
    name = args.query
    query = next(
        (queries[name] for queries in topics.values() if name in queries), None
    )
    if query is None:
        parser.error(f"there is no query {name!r}; see 'adlens list'")
    elif args.command == "describe":
        _describe_query(query)
    elif unknown_options := set(dict(args.set)) - set(_get_default_options(query)):
        parser.error(f"{name} has no option {', '.join(sorted(unknown_options))}")
    elif _writes_own_output(query) and not args.output:
        parser.error(f"{name} stores its result and needs --output")
    elif (args.since or args.until) and (
        _writes_own_output(query) or name not in QUERIES
    ):
        parser.error(f"{name} works on whole tables and takes no dates")
    else:
        try:
            _run_query(query, args)
        except (SchemaError, AnalysisException) as error:
            parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "adlens", description="Advertising analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all queries")
    subparsers.add_parser(
        "describe", help="explain a query and its options"
    ).add_argument("query")
    run_parser = subparsers.add_parser("run", help="run a query")
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--input", required=True, help="folder with the <table>.parquet inputs"
    )
    run_parser.add_argument(
        "--output", help="where to store the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day to read, as 2024-05-01"
    )
    run_parser.add_argument("--until", type=date.fromisoformat, help="last day to read")
    run_parser.add_argument(
        "--format",
        default="parquet",
        choices=_FORMAT_OPTIONS,
        help="file format of a report's --output; jobs and streams always store Parquet",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="an option of the query, as JSON or plain text; may be repeated",
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_default_options(query: Query) -> dict[str, object]:
    return query.__kwdefaults__ or {}


def _writes_own_output(query: Query) -> bool:
    return "output" in inspect.signature(query).parameters


def _list_queries(topics: Topics) -> None:
    width = max(len(name) for queries in topics.values() for name in queries)
    for topic, queries in topics.items():
        print(topic)
        for name, query in queries.items():
            print(f"  {name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _describe_query(query: Query) -> None:
    print(inspect.getdoc(query))
    for option, default in _get_default_options(query).items():
        print(f"  --set {option}={json.dumps(default)}")


def _run_query(query: Query, args: argparse.Namespace) -> None:
    options = dict(args.set)
    for name, value in options.items():
        if isinstance(_get_default_options(query)[name], tuple) and not isinstance(
            value, list
        ):
            options[name] = [value]
    spark, source = build_session(), args.input
    if args.since or args.until:
        source = date_range(spark, source, args.since, args.until)
    if _writes_own_output(query):
        query(spark, source, args.output, **options).show(truncate=40)
    elif args.output:
        writer = query(spark, source, **options).write.format(args.format)
        writer.options(**_FORMAT_OPTIONS[args.format]).save(args.output)
    else:
        query(spark, source, **options).show(truncate=40)
