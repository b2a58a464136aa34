"""Command-line interface. Run `python -m cardsift --help` for usage."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardsift import catalog
from cardsift.config import ConfigError, load_rules, load_schema, load_settings
from cardsift.plans import compaction, curation, masking, screening, versions
from cardsift.quality import deliveries, drafting, fields
from cardsift.reports import headline
from cardsift.session import get_or_create_session
from cardsift.sources import datasets, folders, landing, storage, workspace
from cardsift.sources.tables import ALL_TABLES

REPORTS = {
    "summary": headline.summary,
    "by-category": headline.by_category,
    "by-period": headline.by_period,
}

# Data quality checks on the landing data. Each takes the raw DataFrame, the rules and the schema.
CHECKS = {
    "nulls": lambda df, _, schema: fields.null_violations(df, schema),
    "types": lambda df, rules, schema: fields.count_type_violations(df, schema, rules),
    "profile": lambda df, *_: fields.profile_columns(df, df.columns),
    "cleaning": deliveries.cleaning_audit,
}

# Optional query parameters, mapped to their CLI flag, type and help text.
RUN_OPTIONS = {
    "job_dir": (
        "--job-dir",
        str,
        "where a job keeps its output and state between runs",
    ),
    "rules_file": ("--rules", str, "rules file"),
    "schema_file": ("--schema", str, "schema file"),
    "proposed_rules_file": ("--proposed-rules", str, "rules file to try out"),
    "proposed_schema_file": ("--proposed-schema", str, "schema file to try out"),
    "as_of": ("--as-of", date.fromisoformat, "the day that counts as today"),
    "after": ("--after", date.fromisoformat, "show only the changes of later days"),
}

USER_ERRORS = (
    ConfigError,
    FileNotFoundError,
    FileExistsError,
    datasets.ConcurrentChangeError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. User errors print a message and return 2."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        with landing.explaining_header_errors():
            arguments.action(arguments)
    except USER_ERRORS as error:
        print(f"cardsift: {error}", file=sys.stderr)
        return 2
    return 0


def _cmd_curate(arguments: argparse.Namespace) -> None:
    curation.run(
        get_or_create_session(), arguments.settings, arguments.rules, arguments.schema
    )


def _cmd_report(arguments: argparse.Namespace) -> None:
    _print_json(
        REPORTS[arguments.report](_open_dataset(arguments).read(arguments.version))
    )


def _versions(arguments: argparse.Namespace) -> None:
    if arguments.numbers:
        comparison_df = versions.by_category(
            _open_dataset(arguments), sorted(set(arguments.numbers))
        )
        _print_json(comparison_df.orderBy("category", "version"))
    else:
        _print_json(versions.history(_open_dataset(arguments)))


def _cmd_diff(arguments: argparse.Namespace) -> None:
    dataset = _open_dataset(arguments)
    diff_df = versions.diff_versions(dataset, arguments.old, arguments.new)
    if arguments.output:
        storage.check_not_nested(dataset.spark, dataset.path, arguments.output)
        diff_df = datasets.overwrite_and_read(diff_df, arguments.output)
    _print_json(versions.count_changes(diff_df))


def _cmd_restore(arguments: argparse.Namespace) -> None:
    print(_open_dataset(arguments).restore(arguments.number).number)


def _cmd_compact(arguments: argparse.Namespace) -> None:
    print(
        compaction.compact(
            _open_dataset(arguments), arguments.rows_per_file, arguments.force
        ).number
    )


def _cmd_folders(arguments: argparse.Namespace) -> None:
    for folder in _open_dataset(arguments).folders(arguments.version):
        print(folder)


def _superseded(arguments: argparse.Namespace) -> None:
    for folder in _open_dataset(arguments).superseded(arguments.keep):
        print(folder)


def _cmd_export(arguments: argparse.Namespace) -> None:
    dataset = _open_dataset(arguments)
    storage.check_not_nested(dataset.spark, dataset.path, arguments.target)
    version = dataset.version(arguments.version)
    df = dataset.scan(version)
    folders.write_directory(
        df, arguments.target, version.partition_by, version.compression
    )


def _open_dataset(arguments: argparse.Namespace) -> datasets.VersionedDataset:
    path = arguments.dataset or load_settings(arguments.settings).require(
        "optimized_data_path"
    )
    return datasets.VersionedDataset(get_or_create_session(), path)


def _cmd_draft(arguments: argparse.Namespace) -> None:
    settings = load_settings(arguments.settings)
    raw_path = settings.require("raw_data_path")
    raw_df = landing.read_csv_directory(
        get_or_create_session(), raw_path, settings.csv_options
    )
    _print_json(drafting.draft_schema(raw_df, arguments.target, "schema_draft")[1])


def _cmd_audit(arguments: argparse.Namespace) -> None:
    raw_path = load_settings(arguments.settings).require("raw_data_path")
    lines_df = landing.read_lines(get_or_create_session(), raw_path)
    _print_json(deliveries.audit_files(lines_df).orderBy("file_name"))


def _cmd_check(arguments: argparse.Namespace) -> None:
    rules = load_rules(arguments.rules)
    schema = load_schema(arguments.schema)
    raw_df = curation.read_deliveries(
        get_or_create_session(), load_settings(arguments.settings), schema
    )
    _print_json(CHECKS[arguments.check](raw_df, rules, schema))


def _cmd_screen(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session()
    settings = load_settings(arguments.settings)
    rules = load_rules(arguments.rules)
    schema = load_schema(arguments.schema)
    storage.check_no_overlap(spark, settings.require("raw_data_path"), arguments.target)
    if settings.optimized_data_path:
        storage.check_not_nested(spark, settings.optimized_data_path, arguments.target)
    raw_df = curation.read_deliveries(spark, settings, schema)
    with workspace.tidying():
        screened_df = screening.screen(raw_df, rules, schema)
        datasets.write_dataset(
            screened_df, arguments.target, compression=settings.compression
        )
    _print_json(screening.count_flags(datasets.read_dataset(spark, arguments.target)))


def _cmd_mask(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session()
    settings = load_settings(arguments.settings)
    source_path = settings.require("optimized_data_path")
    storage.check_not_nested(spark, source_path, arguments.target)
    masking.publish_masked(
        datasets.read_dataset(spark, source_path), arguments.target, settings
    )


def _cmd_list(_: argparse.Namespace) -> None:
    queries = catalog.discover_queries().values()
    for package in catalog.PACKAGES:
        print(package)
        for query in queries:
            if query.package == package:
                print(f"  {query.name:30} {query.purpose}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    query = catalog.discover_queries().get(arguments.query)
    if query is None:
        raise ConfigError(f"there is no query {arguments.query}; 'list' shows them all")
    options = {
        name: value for name in RUN_OPTIONS if (value := getattr(arguments, name))
    }
    if unsupported_flags := [
        RUN_OPTIONS[name][0] for name in options if not query.takes(name)
    ]:
        raise ConfigError(f"{query.name} takes no {' or '.join(unsupported_flags)}")
    spark = get_or_create_session(query.name)
    if arguments.output:
        for table in ALL_TABLES:
            storage.check_not_nested(
                spark, table.path(arguments.data_dir), arguments.output
            )
        if arguments.job_dir:
            storage.check_not_nested(spark, arguments.job_dir, arguments.output)
    result_df = query.run(spark, arguments.data_dir, **options)
    if arguments.output:
        datasets.write_dataset(result_df, arguments.output)
    else:
        result_df.show(truncate=40)


def _print_json(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsift", description="Card transactions and fraud."
    )
    subparsers = parser.add_subparsers(required=True)
    settings_args = argparse.ArgumentParser(add_help=False)
    settings_args.add_argument("--settings", help="settings file (TOML, JSON or YAML)")
    config_args = argparse.ArgumentParser(add_help=False, parents=[settings_args])
    config_args.add_argument("--rules", help="rules file")
    config_args.add_argument("--schema", help="schema file")
    dataset_args = argparse.ArgumentParser(add_help=False, parents=[settings_args])
    dataset_args.add_argument(
        "--dataset", help="path of a dataset other than the published one"
    )
    version_args = argparse.ArgumentParser(add_help=False, parents=[dataset_args])
    version_args.add_argument(
        "--version", type=int, help="a version other than the current one"
    )

    curate_parser = subparsers.add_parser(
        "curate", parents=[config_args], help="publish the landing folder"
    )
    curate_parser.set_defaults(action=_cmd_curate)

    report_parser = subparsers.add_parser(
        "report", parents=[version_args], help="report on the published data"
    )
    report_parser.add_argument("report", choices=REPORTS)
    report_parser.set_defaults(action=_cmd_report)

    versions_parser = subparsers.add_parser(
        "versions", parents=[dataset_args], help="list or compare versions"
    )
    versions_parser.add_argument(
        "numbers", type=int, nargs="*", help="versions to compare by category"
    )
    versions_parser.set_defaults(action=_versions)

    diff_parser = subparsers.add_parser(
        "diff", parents=[dataset_args], help="compare two versions row by row"
    )
    diff_parser.add_argument("old", type=int)
    diff_parser.add_argument(
        "new", type=int, nargs="?", help="by default the current version"
    )
    diff_parser.add_argument(
        "--output", help="replace this folder by the rows that differ"
    )
    diff_parser.set_defaults(action=_cmd_diff)

    restore_parser = subparsers.add_parser(
        "restore", parents=[dataset_args], help="go back to a version"
    )
    restore_parser.add_argument("number", type=int)
    restore_parser.set_defaults(action=_cmd_restore)

    compact_parser = subparsers.add_parser(
        "compact", parents=[dataset_args], help="merge small files"
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=compaction.ROWS_PER_FILE
    )
    compact_parser.add_argument(
        "--force", action="store_true", help="rewrite tidy partitions as well"
    )
    compact_parser.set_defaults(action=_cmd_compact)

    folders_parser = subparsers.add_parser(
        "folders", parents=[version_args], help="show where a version lies"
    )
    folders_parser.set_defaults(action=_cmd_folders)

    superseded_parser = subparsers.add_parser(
        "superseded", parents=[dataset_args], help="list what may be deleted"
    )
    superseded_parser.add_argument(
        "--keep", type=int, default=2, help="how many versions are still needed"
    )
    superseded_parser.set_defaults(action=_superseded)

    export_parser = subparsers.add_parser(
        "export", parents=[version_args], help="copy out as plain Parquet"
    )
    export_parser.add_argument("target", help="a folder that does not exist yet")
    export_parser.set_defaults(action=_cmd_export)

    draft_parser = subparsers.add_parser(
        "draft", parents=[settings_args], help="draft a schema from deliveries"
    )
    draft_parser.add_argument(
        "target", help="folder for the schema file; no file in it is changed"
    )
    draft_parser.set_defaults(action=_cmd_draft)

    audit_parser = subparsers.add_parser(
        "audit", parents=[settings_args], help="check the landing files"
    )
    audit_parser.set_defaults(action=_cmd_audit)

    check_parser = subparsers.add_parser(
        "check", parents=[config_args], help="check the delivered values"
    )
    check_parser.add_argument("check", choices=CHECKS)
    check_parser.set_defaults(action=_cmd_check)

    screen_parser = subparsers.add_parser(
        "screen", parents=[config_args], help="flag the delivered rows"
    )
    screen_parser.add_argument(
        "target", help="folder of the flagged rows; it is replaced"
    )
    screen_parser.set_defaults(action=_cmd_screen)

    mask_parser = subparsers.add_parser(
        "mask", parents=[settings_args], help="copy the published data, masked"
    )
    mask_parser.add_argument("target", help="folder of the copy; it is replaced")
    mask_parser.set_defaults(action=_cmd_mask)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        action=_cmd_list
    )

    run_parser = subparsers.add_parser("run", help="run a query on a folder of tables")
    run_parser.add_argument("query")
    run_parser.add_argument("data_dir", help="folder that holds the tables")
    for name, (flag, arg_type, help_text) in RUN_OPTIONS.items():
        run_parser.add_argument(flag, dest=name, type=arg_type, help=help_text)
    run_parser.add_argument(
        "--output", help="replace this folder by the result, instead of showing it"
    )
    run_parser.set_defaults(action=_cmd_run)
    return parser
