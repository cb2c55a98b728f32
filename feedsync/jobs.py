"""Ready-made jobs over a folder of stored tables and landed inputs.

Each job takes a SparkSession and a folder holding `yaml_files`,
`feed_rows`, `feed_tags`, `resource_states`, `feed_changes` and
`tag_deletes` as Parquet (`<folder>/<name>.parquet`) and returns a lazy
DataFrame. They are the entry points a scheduler or a notebook calls; the
operators they combine live in `feedsync.operators` and `feedsync.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync import audits
from feedsync.operators import counts, dictionary, items, versions
from feedsync.plans import changes as change_plan
from feedsync.plans import document_log, exports
from feedsync.plans import imports as import_steps
from feedsync.plans import edit_merge, history, publish, repair, replay, sync, trends
from feedsync.plans import tag_deletes as tag_delete_plan
from feedsync.schemas import CHANGE_SCHEMA, FEED_COLUMNS, KEY, TAG_DELETE_SCHEMA
from feedsync.session import configure, cut
from feedsync.sources.documents import read_documents as parse_documents
from feedsync.sources.documents import read_yaml_table
from feedsync.sources.tables import Tables, new_store, read_table_folder, write_tables

# The resource looked up by `lookup_version`.
LOOKUP_RESOURCE = "catalog-main"
# Number of tags reported per resource by `top_tags_per_resource`.
TOP_K = 3


def tables(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return read_table_folder(spark, folder)


def yaml_files(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_yaml_table(spark, f"{folder.rstrip('/')}/yaml_files.parquet")


def feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder.rstrip('/')}/feed_changes.parquet")


def tag_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(TAG_DELETE_SCHEMA).parquet(f"{folder.rstrip('/')}/tag_deletes.parquet")


def import_run(spark: SparkSession, folder: str) -> import_steps.ImportRun:
    return import_steps.import_documents(yaml_files(spark, folder), tables(spark, folder))


def change_run(spark: SparkSession, folder: str) -> change_plan.ChangeRun:
    return change_plan.apply_changes(feed_changes(spark, folder), tables(spark, folder))


def tag_delete_run(spark: SparkSession, folder: str) -> tag_delete_plan.TagDeleteRun:
    return tag_delete_plan.delete_tags(tag_delete_requests(spark, folder), tables(spark, folder))


def replay_run(spark: SparkSession, folder: str) -> replay.Replay:
    return replay.replay_sync(yaml_files(spark, folder), feed_changes(spark, folder), tables(spark, folder))


# Both sides in the order of their events


def replay_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds after every landed file and table edit took effect at its own time."""
    return replay_run(spark, folder).view


def overwritten_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Table edits whose values a later document replaced."""
    return replay_run(spark, folder).overwritten


def value_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The file or edit that each value of each feed comes from."""
    return replay_run(spark, folder).origins


def publish_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Row changes that bring a copy of the stored feeds up to date."""
    return publish.publish_sync(replay_run(spark, folder))[0]


def concurrent_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds after an import and a change job that ran on one table store at the same time."""
    store = new_store(spark, "concurrent-writers")
    write_tables(tables(spark, folder), store)
    return sync.import_during_edits(yaml_files(spark, folder), feed_changes(spark, folder), store).feeds


def feed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each feed has had under the change log, with the time in which it held."""
    stored = tables(spark, folder)
    valid = cut(change_plan.valid_changes(feed_changes(spark, folder)))
    return history.feed_history(valid, stored.feeds, stored.tags)


def tag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds per tag at the end of every month of the change log, with gains and losses."""
    stored = tables(spark, folder)
    valid = cut(change_plan.valid_changes(feed_changes(spark, folder)))
    return trends.tag_trends(cut(history.feed_history(valid, stored.feeds, stored.tags)), valid)


def merge_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds after the newest documents and the table edits were merged column by column."""
    return edit_merge.merge_edits(yaml_files(spark, folder), tables(spark, folder)).view


def document_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The successive documents of each resource as added, edited and removed feeds."""
    run = replay_run(spark, folder)
    return document_log.document_change_log(items.valid_documents(run.documents, run.violations))


def export_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each resource as numbered parts of a lossless document, 100 feeds each."""
    return exports.export_parts(tables(spark, folder), 100)


# Document import


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).documents


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    return items.flatten_items(import_run(spark, folder).documents)


def validate_items(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).violations


def version_gate(spark: SparkSession, folder: str) -> DataFrame:
    run = import_run(spark, folder)
    valid = items.valid_documents(run.documents, run.violations)
    return versions.version_gate(valid, run.tables.states)


def import_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).decisions


def new_tags(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).new_tags


def intern_tags(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).interned


def encode_tags(spark: SparkSession, folder: str) -> DataFrame:
    run = import_run(spark, folder)
    return run.encoded_items.select("path", "yaml_position", "resource_name", "slug", "tags")


def import_documents(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).feeds


def import_tag_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).dictionary


def import_resource_versions(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).states


def changed_tags(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).changed_tags


def affected_tags(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).affected_tags


def import_plan(spark: SparkSession, folder: str) -> DataFrame:
    return import_run(spark, folder).plan


# Stored tables and the read view


def lookup_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.lookup_version(tables(spark, folder).states, LOOKUP_RESOURCE)


def tag_edges(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.tag_edges(tables(spark, folder).feeds).select(
        *KEY, F.col("pos").cast("int").alias("pos"), "id"
    )


def feeds_with_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    t.register()
    return spark.table("feeds_with_tag_names")


def ordered_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds in document order within their resource, numbered without a one-task window per resource."""
    from feedsync.operators.ranking import number_within

    t = tables(spark, folder)
    view = dictionary.feeds_with_tag_names(t.feeds, t.tags)
    # NULL positions sort last, then slug breaks ties.
    keyed = view.withColumn("__missing", F.col("yaml_position").isNull())
    numbered = number_within(keyed, ["resource_name"], ["__missing", "yaml_position", "slug"], "__rank")
    return numbered.select(
        "resource_name",
        (F.col("__rank") - 1).cast("int").alias("rank"),
        "slug",
        "name",
        "youtube_url",
        "description",
        "author_name",
        "author_wikipedia_fr_url",
        "tag_names",
    )


def filter_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds holding the smallest dictionary id (a one-value aggregate read on the driver)."""
    t = tables(spark, folder)
    smallest = t.tags.agg(F.min("id")).first()[0]
    if smallest is None:
        return t.feeds.limit(0)
    return dictionary.filter_by_tag(t.feeds, smallest).select(*FEED_COLUMNS)


def filter_by_tag_name(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    smallest = t.tags.orderBy("id").limit(1).select("name")
    ids = t.tags.join(smallest, "name", "left_semi").select("id")
    return dictionary.filter_by_tag_ids(t.feeds, ids).select(*FEED_COLUMNS)


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return counts.tag_counts(t.feeds, t.tags)


def refresh_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return counts.refresh_tag_counts(t.feeds, t.tags, tag_delete_requests(spark, folder).select("id"))


def render_items(spark: SparkSession, folder: str) -> DataFrame:
    return exports.render_items(tables(spark, folder), exports.PLAIN)


def assemble_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return exports.assemble_documents(exports.render_items(t, exports.PLAIN), t.states, exports.PLAIN)


def export_documents_plain(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_documents(tables(spark, folder), exports.PLAIN)


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_documents(tables(spark, folder), exports.QUOTED)


# Change log


def dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_plan.dedupe_changes(feed_changes(spark, folder))


def validate_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_plan.validate_changes(feed_changes(spark, folder))


def compact_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_plan.compact_changes(feed_changes(spark, folder))


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_plan.late_changes(feed_changes(spark, folder))


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).feeds


def apply_changes_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).dictionary


def apply_changes_versions(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).states


def upsert_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).upserted()


def insert_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).inserted()[0].feeds


def update_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).updated().feeds


def delete_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return change_run(spark, folder).deleted().feeds


def refused_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming feeds that an insert refuses, as their key is stored already."""
    return change_run(spark, folder).inserted()[1]


def export_changed_documents(spark: SparkSession, folder: str) -> DataFrame:
    run = change_run(spark, folder)
    return exports.export_changed(run.tables.states, run.result(), exports.PLAIN)


# Tag deletes


def delete_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tag_delete_run(spark, folder).feeds


def delete_tags_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return tag_delete_run(spark, folder).dictionary


def delete_tags_versions(spark: SparkSession, folder: str) -> DataFrame:
    return tag_delete_run(spark, folder).states


# Audits and reports


def tag_index(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.tag_index(t.feeds, t.tags)


def stale_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.stale_tag_counts(t.feeds, t.tags)


def dangling_tag_refs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.dangling_tag_refs(t.feeds, t.tags)


def duplicate_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_tag_names(tables(spark, folder).tags)


def near_duplicate_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.near_duplicate_tag_names(tables(spark, folder).tags)


def feeds_without_state(spark: SparkSession, folder: str) -> DataFrame:
    return exports.feeds_without_state(tables(spark, folder))


def empty_resources(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.empty_resources(t.feeds, t.states)


def resource_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.resource_summary(t.feeds, t.states)


def top_tags_per_resource(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.top_tags_per_resource(t.feeds, t.tags, TOP_K)


def position_ties(spark: SparkSession, folder: str) -> DataFrame:
    return audits.position_ties(tables(spark, folder).feeds)


def approx_tag_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.approx_tag_feed_counts(t.feeds, t.tags)


def approx_distinct_tags_per_resource(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_tags_per_resource(tables(spark, folder).feeds)


# Landed-file reports


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_files(yaml_files(spark, folder))


def late_documents(spark: SparkSession, folder: str) -> DataFrame:
    run = import_run(spark, folder)
    return audits.late_documents(run.files, items.valid_documents(run.documents, run.violations))


def latest_document_per_resource(spark: SparkSession, folder: str) -> DataFrame:
    run = import_run(spark, folder)
    return audits.latest_document_per_resource(run.files, items.valid_documents(run.documents, run.violations))


def pending_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    run = import_run(spark, folder)
    latest = audits.latest_document_per_resource(run.files, items.valid_documents(run.documents, run.violations))
    return audits.pending_conflicts(latest, run.tables.states)


def table_drift(spark: SparkSession, folder: str) -> DataFrame:
    run = import_run(spark, folder)
    latest = audits.latest_document_per_resource(run.files, items.valid_documents(run.documents, run.violations))
    return audits.table_drift(latest, items.flatten_items(run.documents), run.tables.feeds, run.tables.tags)


def sync_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return exports.sync_round_trip(tables(spark, folder))


def two_way_sync(spark: SparkSession, folder: str) -> DataFrame:
    from feedsync.plans.sync import two_way_sync as run

    t = tables(spark, folder)
    result = run(yaml_files(spark, folder), feed_changes(spark, folder), tag_delete_requests(spark, folder), t)
    return result.exported


def repair_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stored feeds with one id per tag name and no reference to a missing tag."""
    return repair.repair_tables(tables(spark, folder)).feeds


def repair_tables_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The tag dictionary with one id per name and exact counts."""
    return repair.repair_tables(tables(spark, folder)).tags


def quarantined_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows the rules reject, once per seq, with every rule each breaks."""
    run = change_run(spark, folder)
    rules = run.violations.groupBy("seq").agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    return run.deduplicated.join(rules, "seq").select("seq", "change_ts", "op", "resource_name", "slug", "rules")


def unlisted_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds of the import result that the newest accepted document of their resource does not list.

    The import never deletes, so such feeds stay in the tables and in every
    export; this lists them per resource with the document that left them out.
    """
    run = import_run(spark, folder)
    newest = run.accepted_documents.groupBy("resource_name").agg(
        F.max_by("path", F.struct("version", "path")).alias("path"), F.max("version").alias("version")
    )
    listed = items.flatten_items(run.accepted_documents.join(newest.select("path"), "path", "left_semi"))
    feeds = run.feeds.join(newest, "resource_name")
    return feeds.join(listed.select(*KEY).distinct(), KEY, "left_anti").select(
        "resource_name", "slug", "yaml_position", F.col("path").alias("document_path"), F.col("version").alias("document_version")
    )
