"""Merge a later export of a stored table into it, by key.

The export's row replaces the stored row with the same key and new keys are added. Only files that
hold a changed row are written anew; all others stay part of the table as they are. Rewritten rows are
laid out by time, so that later exports, which mostly change recent rows, touch few files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import all_not_null
from mercato.plans.loader import classify, prepare, reject_table
from mercato.store import TableStore
from mercato.tables import TableSpec


@dataclass
class Merge:
    """What a merge did to a stored table.

    ``changes`` has one row per changed key: ``change`` ('inserted', 'updated' or 'rejected', the
    latter also for rejected rows that were never stored), ``old`` and ``new``, the row's columns
    before and in the export. ``before`` and ``after`` are the table's versions.
    """

    changes: DataFrame
    before: int
    after: int


def _row(cols: list[str]):
    return F.struct(*cols)


def merge_export(store: TableStore, spec: TableSpec, export: DataFrame, layout: str) -> Merge:
    """Apply ``export``, raw rows of the table ``spec``, to that table in ``store``.

    Rows are checked as in a load, against the parents stored in ``store``. A stored row whose key
    the export names only in rows that fail these checks is taken out, so an export of the whole
    table leaves what a load of it would store and reject. Rows whose key the export doesn't name
    stay. ``layout`` is the column that rewritten rows are laid out by.
    """
    cols, key = spec.column_names, spec.primary_key
    before = store.commits(spec.name)[-1].seq
    stored = store.read(spec.name)
    parents = {p: store.read(p) for p in spec.parents}
    rows = (classify(spec, prepare(spec, export), parents)
            .select(*key, F.col("_reason").isNotNull().alias("rejected"), _row(cols).alias("new")))
    old = stored.select(*key, _row(cols).alias("old"), F.col("_metadata.file_name").alias("file"))
    change = (F.when(F.col("rejected"), "rejected").when(F.col("old").isNull(), "inserted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "updated"))
    path = f"{store.root}/_merges/{store.new_data_path(spec.name).rsplit('/', 1)[-1]}"
    (rows.join(old, key, "left").withColumn("change", change).where("change IS NOT NULL")
     .select(*key, "change", "old", "new", "file").write.parquet(path))
    changes = store.spark.read.parquet(path)

    # File names are unique within a table: each has its writing job's id.
    touched = {r.file for r in changes.where("old IS NOT NULL").select("file").distinct().collect()}
    added = changes.where("change != 'rejected'")
    after = before
    if touched or not added.isEmpty():
        files = store.files(spec.name)
        kept = [f for f in files if f.rsplit("/", 1)[-1] not in touched]
        rewritten = [f for f in files if f.rsplit("/", 1)[-1] in touched]
        new = added.select("new.*")
        if rewritten:
            gone = changes.where("old IS NOT NULL").select(*key)
            new = new.unionByName(store.spark.read.schema(spec.schema).parquet(*rewritten)
                                  .join(gone, key, "left_anti"))
        target = store.new_data_path(spec.name)
        new.repartitionByRange(layout).write.parquet(target)
        after = store.commit(spec.name, "replace", [*kept, target], spec.schema, after=before)
    _merge_rejects(store, spec, prepare(spec, export).select(*key).distinct(),
                   changes.where("change = 'rejected'").select("new.*"))
    return Merge(changes.drop("file"), before, after)


def _merge_rejects(store: TableStore, spec: TableSpec, keys: DataFrame, rejected: DataFrame) -> None:
    """Replace the earlier rejects whose key the export names by the rows it still rejects."""
    name, cols = reject_table(spec.name), spec.column_names
    earlier = store.read(name) if store.exists(name) else None
    if earlier is None and rejected.isEmpty():
        return
    if earlier is not None:
        # A NULL key names nothing, so such rows stay, once each.
        rejected = rejected.unionByName(earlier.join(
            keys.where(all_not_null(spec.primary_key)), spec.primary_key, "left_anti")).distinct()
    store.write(name, rejected.select(*cols))


def rows_with_changes(store: TableStore, spec: TableSpec, merge: Merge) -> DataFrame:
    """Every row stored after the merge, with ``change``: 'inserted', 'updated' or 'unchanged'."""
    done = merge.changes.where("change != 'rejected'").select(*spec.primary_key, "change")
    return (store.read(spec.name).join(done, spec.primary_key, "left")
            .select(*spec.column_names,
                    F.coalesce("change", F.lit("unchanged")).alias("change")))
