"""Build the flat vulnerability dataset in a data folder, keep it current, and query it."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.functions.bands import Bands
from recordlake.functions.ids import natural_key
from recordlake.operators.pieces import piece_order
from recordlake.operators.run_states import MODES
from recordlake.plans import audit, maintenance, product_index
from recordlake.plans.catch_up import catch_up
from recordlake.plans.options import Feeds, Options
from recordlake.plans.refresh import refresh, refresh_flags
from recordlake.runtime.files import Location
from recordlake.runtime.session import build_session
from recordlake.sinks.data_folder import STATS_REPORT, DataFolder
from recordlake.sinks.plain_folder import PlainFolder
from recordlake.sources.files import RecordTree, read_catalog, read_change_log
from recordlake.sources.plain_folder import PlainFiles
from recordlake.sources.tables import SCHEMAS
from recordlake.state import DESCRIPTION_CHARS_KEY
from recordlake.streaming import run_available_now
from recordlake.streaming.refresh import LogEditions, follow_log
from recordlake.views import register_views

Command = Callable[[DataFolder, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(DataFolder(spark or build_session(), args.data_dir), args)


def _cmd_refresh(folder: DataFolder, args: argparse.Namespace) -> None:
    """Run a delta if that is safe, and otherwise rebuild."""
    change_log_df = _load_feed(folder.spark, "delta_log", args.change_log)
    feeds = replace(_load_feeds(folder.spark, args), delta_log=change_log_df)
    result = refresh(folder, feeds, _resolve_options(folder, args))
    print(result.report, result.edition.text(STATS_REPORT), sep="\n\n")


def _cmd_land(folder: DataFolder, args: argparse.Namespace) -> None:
    """Hand a downloaded edition of the change log to the job that follows it."""
    change_log_df = _load_feed(folder.spark, "delta_log", args.change_log)
    _open_log_editions(folder).land(
        change_log_df, _resolve_options(folder, args).run_utc
    )


def _cmd_follow(folder: DataFolder, args: argparse.Namespace) -> None:
    """Run a refresh for each edition of the change log as it lands."""
    writer = follow_log(
        _open_log_editions(folder).stream(),
        folder,
        lambda edition_utc: _load_feeds(folder.spark, args),
        (folder.root / "follow" / "checkpoint").path,
        _resolve_options(folder, args),
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
        print(folder.current().text(STATS_REPORT))


def _cmd_flags(folder: DataFolder, args: argparse.Namespace) -> None:
    """Refresh only the exploited flags."""
    catalog_df = _load_feed(folder.spark, "kev_catalog", args.catalog)
    print(refresh_flags(folder, catalog_df, _resolve_options(folder, args)).line)


def _cmd_catch_up(folder: DataFolder, args: argparse.Namespace) -> None:
    """Work off a backlog of downloads, as one run per day."""
    fetches_df = _load_feed(folder.spark, "record_fetches", args.fetches)
    print(
        catch_up(folder, fetches_df, _resolve_options(folder, args), args.through).text(
            STATS_REPORT
        )
    )


def _cmd_import(folder: DataFolder, args: argparse.Namespace) -> None:
    """Take over a dataset that was kept as plain CSV files."""
    source = PlainFiles.from_folder(folder.spark, args.source)
    print(
        maintenance.import_plain(folder, source, _resolve_options(folder, args)).text(
            STATS_REPORT
        )
    )


def _cmd_export(folder: DataFolder, args: argparse.Namespace) -> None:
    """Publish the dataset as plain files that other tools can read by pattern."""
    target = PlainFolder(folder.spark, args.target, args.whole_shards)
    maintenance.export_plain(folder, target, not args.no_verify)


def _cmd_reband(folder: DataFolder, args: argparse.Namespace) -> None:
    """Move the dataset to other year bands."""
    print(
        maintenance.reshard(folder, _resolve_options(folder, args)).text(STATS_REPORT)
    )


def _cmd_rewind(folder: DataFolder, args: argparse.Namespace) -> None:
    """Set the cursor back, so that the next delta repeats the changes since then."""
    maintenance.rewind_cursor(folder, args.cursor)


def _cmd_files(folder: DataFolder, args: argparse.Namespace) -> None:
    """List the CSV files of the current dataset."""
    for file in folder.current().csv_files().orderBy(piece_order()).toLocalIterator():
        print(folder.locate(file.file_path))


def _cmd_superseded(folder: DataFolder, args: argparse.Namespace) -> None:
    """List the files and folders that are no longer in use."""
    for path in folder.superseded(args.keep):
        print(path)


def _cmd_audit(folder: DataFolder, args: argparse.Namespace) -> None:
    """Check the CSV and the Parquet copy of every piece against its checksum."""
    if args.repair:
        print(f"{audit.repair_pieces(folder)} pieces written again")
        return
    faulty_df = audit.audit_pieces(folder.current()).filter(audit.is_faulty())
    count = 0
    for count, row in enumerate(faulty_df.toLocalIterator(), 1):
        csv_status = row.csv_problem or "sound"
        table_status = row.table_problem or "sound"
        print(f"{folder.locate(row.file_path)}: CSV {csv_status}, table {table_status}")
    if count:
        raise SystemExit(f"{count} pieces are faulty; restore them with --repair")


def _cmd_show(folder: DataFolder, args: argparse.Namespace) -> None:
    """Print the rows of some ids as JSON, without scanning the dataset."""
    ids_df = folder.spark.createDataFrame(
        [[cve_id] for cve_id in args.ids], "cve_id string"
    )
    for row in folder.current().rows_of(ids_df).orderBy("cve_id").collect():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _cmd_index(folder: DataFolder, args: argparse.Namespace) -> None:
    """Create the product index, which all later runs keep current."""
    product_index.create_index(folder)


def _cmd_search(folder: DataFolder, args: argparse.Namespace) -> None:
    """List the ids that affect a product, from the index alone."""
    matched_df = product_index.find(folder.current(), args.name, args.cpe)
    for row in matched_df.orderBy(natural_key("cve_id")).toLocalIterator():
        print(row.cve_id)


def _cmd_sql(folder: DataFolder, args: argparse.Namespace) -> None:
    """Query the views cves, cves_text, changes and runs."""
    register_views(folder.current())
    folder.spark.sql(args.query).show(args.rows, truncate=False)


def _open_log_editions(folder: DataFolder) -> LogEditions:
    return LogEditions(folder.spark, (folder.root / "follow" / "editions").path)


def _load_feeds(spark: SparkSession, args: argparse.Namespace) -> Feeds:
    """Load the current record files, record fetches and KEV catalog."""
    return Feeds(
        record_files=_load_feed(spark, "record_files", args.records),
        record_fetches=_load_feed(spark, "record_fetches", args.fetches),
        kev_catalog=_load_feed(spark, "kev_catalog", args.catalog),
    )


def _load_feed(
    spark: SparkSession, name: str, path: str | None
) -> DataFrame | RecordTree | None:
    """Load a feed in its upstream format if detected from the path, otherwise as Parquet."""
    if path is None:
        return None
    if name == "record_files" and (Location(spark, path) / "cves").exists():
        return RecordTree(spark, path)
    json_readers = {"delta_log": read_change_log, "kev_catalog": read_catalog}
    if name in json_readers and path.endswith(".json"):
        return json_readers[name](spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _resolve_options(folder: DataFolder, args: argparse.Namespace) -> Options:
    """Resolve options by precedence: CLI arguments, persisted dataset settings, then defaults."""
    edition = folder.current()
    persisted = {
        "bands": edition.state.bands,
        "max_description_chars": edition.state.values.get(DESCRIPTION_CHARS_KEY),
    }
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Options)
    }
    settings = (*persisted.items(), *overrides.items())
    return Options(**{name: value for name, value in settings if value is not None})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, writes: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--data-dir", required=True, help="the data folder")
        if writes:
            _add_layout_options(subparser)
        return subparser

    refresh_parser = add_command("refresh", _cmd_refresh, writes=True)
    refresh_parser.add_argument("--mode", choices=MODES)
    refresh_parser.add_argument(
        "--change-log", help="the change log, as .json or as a Parquet table"
    )
    _add_feed_options(refresh_parser)
    refresh_parser.add_argument(
        "--limit", type=int, help="a trial on so many records; the cursor stays"
    )

    land_parser = add_command("land", _cmd_land)
    land_parser.add_argument(
        "--change-log", required=True, help="as .json or as a Parquet table"
    )
    land_parser.add_argument("--run-utc", help="when it was downloaded; by default now")
    follow_parser = add_command("follow", _cmd_follow, writes=True)
    _add_feed_options(follow_parser)
    follow_parser.add_argument(
        "--every", help="keep running and look so often, such as '5 minutes'"
    )

    add_command("flags", _cmd_flags, writes=True).add_argument(
        "--catalog", required=True
    )
    catch_up_parser = add_command("catch-up", _cmd_catch_up, writes=True)
    catch_up_parser.add_argument("--fetches", required=True)
    catch_up_parser.add_argument(
        "--through", type=date.fromisoformat, help="the last day to apply"
    )
    add_command("import", _cmd_import, writes=True).add_argument(
        "--source", required=True
    )
    export_parser = add_command("export", _cmd_export)
    export_parser.add_argument(
        "--target", required=True, help="the folder for shards/*.csv and the rest"
    )
    export_parser.add_argument(
        "--whole-shards", action="store_true", help="write one file per shard"
    )
    export_parser.add_argument(
        "--no-verify", action="store_true", help="do not read the shards back"
    )
    add_command("reband", _cmd_reband, writes=True)
    add_command("rewind", _cmd_rewind).add_argument("--cursor", required=True)
    add_command("files", _cmd_files)
    superseded_parser = add_command("superseded", _cmd_superseded)
    superseded_parser.add_argument(
        "--keep", type=int, default=2, help="editions that must stay readable"
    )
    audit_parser = add_command("audit", _cmd_audit)
    audit_parser.add_argument(
        "--repair", action="store_true", help="restore each from its sound copy"
    )
    add_command("show", _cmd_show).add_argument("ids", nargs="+")
    add_command("index", _cmd_index)
    search_parser = add_command("search", _cmd_search)
    search_parser.add_argument("--name", help="the product's name, in any case")
    search_parser.add_argument("--cpe", help="its CPE fields, as vendor:product")
    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    return parser


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--records", help="the folder that holds cves/, or a Parquet table of it"
    )
    parser.add_argument(
        "--fetches", help="landed downloads; without them a delta reads --records"
    )
    catalog_group = parser.add_mutually_exclusive_group(required=True)
    catalog_group.add_argument(
        "--catalog", help="the exploited catalog, as .json or as a Parquet table"
    )
    catalog_group.add_argument(
        "--no-catalog", action="store_true", help="run without the catalog"
    )
    parser.add_argument(
        "--skip-unchanged", action="store_true", help="ignore no-op updates"
    )


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--bands",
        type=lambda text: Bands.tidy(text.split(",")),
        help="the last year of each band but the newest, such as 2022,2025; it is remembered",
    )
    parser.add_argument(
        "--max-description-chars", type=int, help="shorten longer descriptions"
    )
    parser.add_argument(
        "--piece-rows", type=int, help="the rows per CSV piece; it is remembered"
    )
    parser.add_argument("--max-shard-bytes", type=int, help="report larger shards")
    parser.add_argument(
        "--max-change-rows", type=int, help="write only a header above this"
    )
    parser.add_argument(
        "--run-utc", help="the time under which the run is filed; by default now"
    )
