"""The successive documents of each resource as a change log, removed feeds included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.items import flatten_items
from feedsync.operators.ranking import number_within, scan_within
from feedsync.plans.history import STATE_COLUMNS, differing_columns, state
from feedsync.schemas import KEY
from feedsync.session import cut


def document_change_log(documents: DataFrame) -> DataFrame:
    """One row per document and feed that it adds, edits or no longer lists: path, resource_name, version, slug, op, values.

    `documents` are valid ones with `modified_at`, compared in the order of
    (version, modified_at, path). Of a slug listed twice the last item counts,
    and a mere change of position is none. Values are NULL for a `delete`.
    """
    numbered = cut(number_within(documents.select("resource_name", "path", "version", "modified_at"), ["resource_name"],
                                 ["version", "modified_at", "path"], "number"))
    listed = flatten_items(documents).groupBy(*KEY, "path").agg(F.max_by(state(), "yaml_position").alias("state"))
    listed = listed.join(numbered.select("path", "number"), "path").select(*KEY, "number", "state")
    number = F.col("number")
    # A feed's listings may have gaps: it is gone after a document that has one, and new after it.
    found = cut(scan_within(listed, KEY, ["number"], previous={"before": F.struct("number", "state")}, following={"next": number}))
    same = (F.col("before.number") == number - 1) & (F.size(differing_columns(F.col("before.state"), F.col("state"))) == 0)
    upserts = found.where(~F.coalesce(same, F.lit(False))).select(*KEY, "number", F.lit("upsert").alias("op"), "state")
    gone = found.where(F.col("next").isNull() | (F.col("next") > number + 1))
    deletes = gone.select(*KEY, (number + 1).alias("number"), F.lit("delete").alias("op"), F.lit(None).cast(found.schema["state"].dataType).alias("state"))
    changes = upserts.unionByName(deletes).join(numbered, ["resource_name", "number"])
    return changes.select("path", "resource_name", "version", "slug", "op", *[F.col(f"state.{name}").alias(name) for name in STATE_COLUMNS])
