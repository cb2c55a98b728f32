"""Command line: `python -m feedsync <command> ...`, one command per sync job.

Every command reads the newest complete generation of a table store and
commits a new one, resource_states last; should another command commit one
meanwhile, it starts over on that. With --tables, a folder of
feed_rows/feed_tags/resource_states Parquet tables becomes the newest
generation first.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedsync.plans.changes import run_changes
from feedsync.plans.edit_merge import run_merge
from feedsync.plans.exports import PLAIN, QUOTED, write_documents
from feedsync.plans.imports import run_import
from feedsync.plans.repair import repair_tables
from feedsync.plans.sync import run_sync
from feedsync.plans.tag_deletes import delete_tags
from feedsync.schemas import CHANGE_SCHEMA, TAG_DELETE_SCHEMA
from feedsync.session import configure
from feedsync.sources.documents import read_yaml_folder, read_yaml_table
from feedsync.sources.tables import empty_tables, read_store, read_table_folder, update_store, write_tables
from feedsync.streaming import runners


def _files(spark, args):
    return read_yaml_table(spark, args.inbox) if args.parquet else read_yaml_folder(spark, args.inbox)


def _changes(spark, args):
    return spark.read.schema(CHANGE_SCHEMA).parquet(args.changes)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="feedsync")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name, help_text):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--store", required=True, help="table store folder (generations set-<n>)")
        p.add_argument("--tables", help="put the tables in this folder into the store first")
        return p

    command("init", "write empty tables as the first generation")
    p = command("import", "import landed YAML documents")
    p.add_argument("--inbox", required=True, help="folder of .yaml files, or a Parquet table of them with --parquet")
    p.add_argument("--parquet", action="store_true")
    p = command("merge", "import the newest documents, keeping table edits they do not contradict")
    p.add_argument("--inbox", required=True, help="folder of .yaml files, or a Parquet table of them with --parquet")
    p.add_argument("--parquet", action="store_true")
    p = command("apply-changes", "apply a change log (Parquet)")
    p.add_argument("--changes", required=True)
    p = command("sync", "replay the files and changes that arrived since the last run, and write the documents of changed resources")
    p.add_argument("--inbox", required=True, help="folder of .yaml files, or a Parquet table of them with --parquet")
    p.add_argument("--parquet", action="store_true")
    p.add_argument("--changes", required=True)
    p.add_argument("--style", choices=[PLAIN, QUOTED], default=QUOTED)
    p = command("delete-tags", "apply tag delete requests (Parquet)")
    p.add_argument("--requests", required=True)
    command("repair", "merge tags stored twice, drop references to missing tags and recount")
    p = command("export", "write one document per resource")
    p.add_argument("--output", required=True)
    p.add_argument("--style", choices=[PLAIN, QUOTED], default=QUOTED)
    p = command("stream-documents", "import landed documents continuously")
    p.add_argument("--inbox", required=True, help="folder of .yaml files, or of Parquet tables of them with --parquet")
    p.add_argument("--parquet", action="store_true")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="stop when every available file is applied")
    p = command("stream-changes", "apply the change log continuously")
    p.add_argument("--changes", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"feedsync {args.command}").getOrCreate())
    if args.tables:
        write_tables(read_table_folder(spark, args.tables), args.store)
    if args.command == "init":
        write_tables(empty_tables(spark), args.store)
    elif args.command == "import":
        run_import(_files(spark, args), args.store)
    elif args.command == "merge":
        run_merge(_files(spark, args), args.store)
    elif args.command == "apply-changes":
        run_changes(_changes(spark, args), args.store)
    elif args.command == "sync":
        run_sync(_files(spark, args), _changes(spark, args), args.store, args.style)
    elif args.command == "delete-tags":
        requests = spark.read.schema(TAG_DELETE_SCHEMA).parquet(args.requests)
        update_store(spark, args.store, lambda tables: (delete_tags(requests, tables).result(), {}))
    elif args.command == "repair":
        update_store(spark, args.store, lambda tables: (repair_tables(tables), {}))
    elif args.command == "export":
        refused = write_documents(read_store(spark, args.store), args.output, args.style)
        # Named in full beside the export; there may be very many.
        refused.write.mode("errorifexists").json(f"{args.output.rstrip('/')}-refused")
    elif args.command == "stream-documents":
        read = runners.read_yaml_stream if args.parquet else runners.read_yaml_folder_stream
        stream = read(spark, args.inbox)
        runners.run_document_stream(stream, args.store, args.checkpoint, args.once).awaitTermination()
    elif args.command == "stream-changes":
        stream = runners.read_change_stream(spark, args.changes)
        runners.run_change_stream(stream, args.store, args.checkpoint, args.once).awaitTermination()


if __name__ == "__main__":
    main()
