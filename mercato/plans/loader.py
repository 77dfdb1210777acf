"""Load raw marketplace tables into typed, key-checked stored tables.

Per table, in parent-before-child order:

1. read the input (Parquet, or CSV through :mod:`mercato.sources.csv`), and
   for the location table reduce raw points to one clean row per zip prefix;
2. conform to the declared columns and types, failing on values that do not
   fit;
3. collapse exact repeated rows to one per primary key, counting them in the
   same aggregation;
4. reject rows whose primary key has a NULL part or is shared with a
   different row;
5. check foreign keys, in declared order, against the parent rows stored by
   this run: ``quarantine`` rejects the row once, ``nullify`` keeps it with
   the key set to NULL;
6. write accepted and rejected rows in one pass, partitioned by outcome, to a
   staging folder that later tables read as their parent.

Only when every table has been staged are they published, parents first; a
table that has rejects also gets ``<table>_echecs``. A run that stops
part-way publishes nothing that is incomplete, and running again reuses
the tables it did publish, so the end result equals one uninterrupted load.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.cleaning import clean_locations
from mercato.operators.conform import conform
from mercato.operators.joins import BROADCAST_MAX_ROWS, all_not_null, flag_matches, remember_rows
from mercato.session import work_dir, written
from mercato.store import TableStore
from mercato.tables import MARKETPLACE, TableSpec, load_order

OUTCOME = "load_outcome"
REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("keys_nullified", T.LongType()),
])


def reject_table(name: str) -> str:
    return f"{name}_echecs"


# ---------------------------------------------------------------- inputs ---
_SUFFIXES = ((".parquet", "parquet"), (".csv", "csv"), (".csv.gz", "csv"))


def _entries(spark: SparkSession, raw_dir: str) -> dict[str, tuple[str, str, int, int, bool]]:
    return {e[0]: e for e in TableStore(spark, raw_dir).fs.list_status(raw_dir)}


def input_paths(spark: SparkSession, raw_dir: str, spec: TableSpec,
                entries: dict | None = None) -> tuple[str, str]:
    """(format, path) of a table's raw input in ``raw_dir``."""
    entries = entries if entries is not None else _entries(spark, raw_dir)
    base = spec.input or spec.name
    for suffix, fmt in _SUFFIXES:
        if base + suffix in entries:
            return fmt, entries[base + suffix][1]
    raise FileNotFoundError(f"no input for table {spec.name} in {raw_dir}")


def read_input(spark: SparkSession, raw_dir: str, spec: TableSpec,
               entries: dict | None = None) -> DataFrame:
    fmt, path = input_paths(spark, raw_dir, spec, entries)
    if fmt == "parquet":
        return spark.read.parquet(path)
    from mercato.sources.csv import read_csv
    return read_csv(spark, path, sep=spec.separator, extra_na=spec.na_values)


def read_inputs(spark: SparkSession, raw_dir: str,
                specs: list[TableSpec] = MARKETPLACE) -> dict[str, DataFrame]:
    entries = _entries(spark, raw_dir)
    return {s.name: read_input(spark, raw_dir, s, entries) for s in specs}


def inputs_fingerprint(spark: SparkSession, raw_dir: str,
                       specs: list[TableSpec] = MARKETPLACE) -> str:
    """A digest of the input files (names, sizes, modification times) and the
    specs, identifying one load of one input."""
    fs = TableStore(spark, raw_dir).fs
    entries = _entries(spark, raw_dir)
    h = hashlib.sha1()
    for s in specs:
        _, path = input_paths(spark, raw_dir, s, entries)
        e = entries[path.rsplit("/", 1)[-1]]
        files = fs.list_files(path) if e[4] else [(e[1], e[2], e[3])]
        for f in files:
            h.update(repr(f).encode())
        h.update(repr((s.name, [(c.name, c.declared) for c in s.columns], s.primary_key,
                       s.foreign_keys, s.composite_key, s.on_orphan)).encode())
    return h.hexdigest()[:20]


# -------------------------------------------------------- classification ---
def prepare(spec: TableSpec, raw: DataFrame) -> DataFrame:
    """Clean (locations), explode and conform one raw input."""
    df = raw
    if spec.clean_locations:
        df = clean_locations(df)
    if spec.explode_on:
        from mercato.operators.cleaning import explode_list
        if spec.explode_as and spec.explode_as != spec.explode_on:
            # Splitting into a new column keeps only rows complete in every
            # source column, undeclared ones included.
            df = df.na.drop("any")
        # A NULL list gives no row.
        df = explode_list(df, spec.explode_on, spec.explode_as)
    return conform(df, spec)


#: Reason of the one row that stands for a key with several versions; see :func:`key_versions`.
SEVERAL = "several versions"


def _batch_part(existing: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """The stored rows whose key occurs in ``rows``: a batch is small beside the table."""
    return existing.join(rows.select(*key).distinct(), key, "left_semi")


def key_versions(spec: TableSpec, rows: DataFrame, keys: DataFrame,
                 existing: DataFrame | None = None) -> DataFrame:
    """Every different row of ``rows`` that holds one of ``keys``, with ``_copies``, but for rows that
    are stored already."""
    cols, pk = spec.column_names, spec.primary_key
    found = rows.join(keys.select(*pk), pk, "left_semi").select(*cols)
    out = found.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    if existing is not None:
        old = _batch_part(existing, found, pk).select(F.struct(*cols).alias("_old"))
        out = out.join(old, F.struct(*cols).eqNullSafe(F.col("_old")), "left_anti")
    return out


def _repeated_keys(rows: DataFrame, key: list[str]) -> DataFrame | None:
    """Hashes of all keys that several rows hold, or None if they are too many to broadcast.

    Different keys may share a hash, so a listed key can still be held by one row only.
    """
    found = written(rows.groupBy(F.xxhash64(*key).alias("_hash")).agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("_hash"))
    return F.broadcast(found) if found.count() <= BROADCAST_MAX_ROWS else None


def _one_per_key(spec: TableSpec, rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """One row per key, with ``_copies`` and ``_reason``.

    Most keys occur once. Only hashes of keys are shuffled to find the others, whose rows alone are
    then brought together. Cleaned locations are few and have one row per key already.
    """
    repeated = (None if existing is not None or spec.clean_locations
                else _repeated_keys(rows, spec.primary_key))
    if repeated is None:
        return _merge_keys(spec, rows, existing)
    hashed = rows.withColumn("_hash", F.xxhash64(*spec.primary_key))
    single = hashed.join(repeated, "_hash", "left_anti").select(
        *spec.column_names, F.lit(1).cast("long").alias("_copies"),
        F.lit(None).cast("string").alias("_reason"))
    return single.unionByName(_merge_keys(spec, hashed.join(repeated, "_hash", "left_semi"), None))


def _merge_keys(spec: TableSpec, rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """One row per key, with ``_copies`` and ``_reason``.

    Copies of a row meet in one aggregation, which combines them before the shuffle. A digest that
    also covers which columns are NULL tells keys whose rows differ.
    """
    cols, pk = spec.column_names, spec.primary_key
    rest = [c for c in cols if c not in pk] or pk[:1]  # the key itself moves once
    digest = F.xxhash64(*cols, *(F.col(c).isNull() for c in cols))
    out = (rows.groupBy(*pk).agg(
        F.min(F.struct(*rest)).alias("_row"), F.count(F.lit(1)).alias("_copies"),
        F.min(digest).alias("_low"), F.max(digest).alias("_high")))
    reason = F.when(F.col("_low") != F.col("_high"), SEVERAL)
    if existing is not None:
        old = _batch_part(existing, rows, pk).select(*pk, F.struct(*rest).alias("_old"))
        out = (out.join(old, pk, "left")
               .where((F.col("_low") != F.col("_high")) | ~F.col("_old").eqNullSafe(F.col("_row"))))
        reason = F.coalesce(reason, F.when(F.col("_old").isNotNull(), "primary_key"))
    return out.withColumn("_reason", reason).select(
        *(c if c in pk else f"_row.{c}" for c in cols), "_copies", "_reason")


def classify(spec: TableSpec, rows: DataFrame, parents: dict[str, DataFrame],
             policy: str | None = None, existing: DataFrame | None = None,
             parent_rows: dict[str, int] | None = None, all_versions: bool = True) -> DataFrame:
    """Distinct rows of ``rows`` with ``_copies``, ``_reason`` (NULL when the
    row is stored) and ``_nullified``.

    ``parents`` holds the stored rows of every parent table of this run and
    ``parent_rows`` their row counts where known (they decide broadcasts).
    With ``existing`` (rows already stored), rows equal to a stored row are
    dropped and keys already stored count as taken. Without ``all_versions``,
    a key whose rows differ has one row, with the reason ``SEVERAL``, and the
    input is read only once.
    """
    cols = spec.column_names
    pk = spec.primary_key
    if pk:
        key_ok = all_not_null(pk)
        out = _one_per_key(spec, rows.where(key_ok), existing)
        if all_versions:
            several = F.coalesce(F.col("_reason") == SEVERAL, F.lit(False))
            versions = key_versions(spec, rows, out.where(several), existing)
            out = out.where(~several).unionByName(
                versions.withColumn("_reason", F.lit("primary_key")))
        # Rows with a NULL key part skip the key shuffle: they are rejected.
        unkeyed = rows.where(~key_ok).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        out = out.unionByName(unkeyed.withColumn("_reason", F.lit("primary_key")))
    else:
        out = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        if existing is not None:
            old = existing.select(F.struct(*cols).alias("_old"))
            out = out.join(old, F.struct(*cols).eqNullSafe(F.col("_old")), "left_anti")
        out = out.withColumn("_reason", F.lit(None).cast("string"))
    out = out.withColumn("_nullified", F.lit(False))
    on_orphan = policy or spec.on_orphan
    for i, fk in enumerate(spec.foreign_keys):
        flag = f"_fk{i}"
        out = flag_matches(out, parents[fk.parent], list(fk.columns), list(fk.parent_columns), flag,
                           parent_rows=(parent_rows or {}).get(fk.parent), values=rows)
        if on_orphan == "nullify":
            lost = F.col(flag) == F.lit(False)
            for c in fk.columns:
                lost = lost & F.col(c).isNotNull()
            out = out.withColumn("_nullified", F.col("_nullified") | lost)
            for c in fk.columns:
                out = out.withColumn(c, F.when(F.col(flag), F.col(c)))
        else:
            out = out.withColumn("_reason", F.coalesce(
                F.col("_reason"), F.when(~F.col(flag), F.lit("foreign_key:" + ",".join(fk.columns)))))
        out = out.drop(flag)
    if spec.composite_key is not None:
        fk = spec.composite_key
        out = flag_matches(out, parents[fk.parent], list(fk.columns), list(fk.parent_columns), "_ck",
                           parent_rows=(parent_rows or {}).get(fk.parent))
        out = out.withColumn("_reason", F.coalesce(
            F.col("_reason"), F.when(~F.col("_ck"), F.lit("foreign_key:" + ",".join(fk.columns))))
        ).drop("_ck")
    return out


@dataclass
class Staged:
    name: str
    stored_path: str
    rejected_path: str | None
    stats: dict


def stage(spark: SparkSession, spec: TableSpec, raw: DataFrame, parents: dict[str, DataFrame],
          path: str, policy: str | None = None, existing: DataFrame | None = None,
          recheck: DataFrame | None = None, parent_rows: dict[str, int] | None = None) -> Staged:
    """Classify one table and write stored and rejected rows in one pass.

    ``recheck`` rows (earlier rejects) are classified again with the input.
    """
    rows = prepare(spec, raw)
    if recheck is not None:
        rows = rows.unionByName(recheck.select(*spec.column_names))
    classified = classify(spec, rows, parents, policy, existing, parent_rows, all_versions=False)
    stored = F.col("_reason").isNull()
    # The staged files carry two bookkeeping columns (input copies and the
    # nullified flag); the published schema leaves them out.
    (classified
     .select(*spec.column_names, F.col("_copies").cast("bigint").alias("_copies"),
             (stored & F.col("_nullified")).alias("_nullified"),
             F.when(stored, F.lit("stored")).when(F.col("_reason") == SEVERAL, "several")
             .otherwise(F.lit("rejected")).alias(OUTCOME))
     .write.partitionBy(OUTCOME).parquet(path))
    fs = TableStore(spark, path).fs
    stored_path = f"{path}/{OUTCOME}=stored"
    rejected_path = f"{path}/{OUTCOME}=rejected"
    several_path = f"{path}/{OUTCOME}=several"
    if fs.exists(several_path):
        # Keys whose rows differ are rare. Only now are all their rows read.
        (key_versions(spec, rows, spark.read.schema(spec.schema).parquet(several_path), existing)
         .select(*spec.column_names, F.col("_copies").cast("bigint").alias("_copies"),
                 F.lit(False).alias("_nullified"))
         .write.mode("append").parquet(rejected_path))
    written = T.StructType(spec.schema.fields + [
        T.StructField("_copies", T.LongType()), T.StructField("_nullified", T.BooleanType()),
        T.StructField(OUTCOME, T.StringType())])
    counts = {r[OUTCOME]: r for r in spark.read.schema(written).parquet(path).groupBy(OUTCOME).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_nullified"), 1)).alias("nullified")).collect()}
    st, rj = counts.get("stored"), counts.get("rejected")
    stats = {"rows_read": int((st.copies if st else 0) + (rj.copies if rj else 0)),
             "rows_loaded": int(st.rows if st else 0),
             "rows_rejected": int(rj.rows if rj else 0),
             "keys_nullified": int(st.nullified if st else 0)}
    if not fs.exists(stored_path):
        spark.createDataFrame([], spec.schema).write.parquet(stored_path)
    return Staged(spec.name, stored_path, rejected_path if fs.exists(rejected_path) else None,
                  stats)


# ------------------------------------------------------------------ load ---
def load_tables(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, load_id: str,
                specs: list[TableSpec] = MARKETPLACE, policy: str | None = None) -> DataFrame:
    """Load ``raw`` frames into ``store`` and return the per-table report.

    Tables already published in ``store`` by a load with the same ``load_id``
    are reused, so a stopped load can simply be run again.
    """
    ordered = load_order(specs)
    staging = f"{store.root}/_staging/{load_id}-{uuid.uuid4().hex[:12]}"
    parents: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}
    done: dict[str, dict] = {}
    staged: dict[str, Staged] = {}
    for level in dependency_levels(ordered):
        todo = []
        for spec in level:
            info = store.latest_info(spec.name)
            if info and info.get("load_id") == load_id:
                parents[spec.name] = store.read(spec.name)
                done[spec.name] = info["stats"]
                rows[spec.name] = info["stats"]["rows_loaded"]
            else:
                todo.append(spec)

        def run(spec: TableSpec) -> Staged:
            return stage(spark, spec, raw[spec.name], parents, f"{staging}/{spec.name}", policy,
                         parent_rows=rows)

        # Tables of one level do not depend on each other: stage them as
        # concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            results = list(pool.map(run, todo))
        for spec, st in zip(todo, results):
            parents[spec.name] = spark.read.schema(spec.schema).parquet(st.stored_path)
            rows[spec.name] = st.stats["rows_loaded"]
            staged[spec.name] = st
    staged_list = [(s, staged[s.name]) for s in ordered if s.name in staged]
    # Every table validated: publish, parents first; a table's commit comes
    # after its reject table's, so a published table is always complete.
    for spec, st in staged_list:
        rejects = reject_table(spec.name)
        if st.rejected_path:
            store.commit(rejects, "replace", [st.rejected_path], spec.schema,
                         {"load_id": load_id})
        elif store.exists(rejects):
            store.commit(rejects, "replace", [], spec.schema, {"load_id": load_id})
        store.commit(spec.name, "replace", [st.stored_path], spec.schema,
                     {"load_id": load_id, "stats": st.stats})
        done[spec.name] = st.stats
    rows = [(s.name, done[s.name]["rows_read"], done[s.name]["rows_loaded"],
             done[s.name]["rows_rejected"], done[s.name]["keys_nullified"]) for s in ordered]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def append_tables(spark: SparkSession, batch: dict[str, DataFrame], store: TableStore,
                  batch_id: str, specs: list[TableSpec] = MARKETPLACE,
                  policy: str | None = None) -> DataFrame:
    """Append a later batch to the tables already published in ``store``.

    ``batch`` holds the new raw rows of some tables; the others stay as
    stored. Rows equal to a stored row are skipped, keys already stored count
    as taken, and foreign keys match stored parents as well as parents of this
    batch. Earlier rejects are checked again with the batch, so a row whose
    parent arrives later is stored then, and the reject table is replaced by
    the rows still rejected. Tables whose input is reduced before loading
    (the location points) cannot be appended to.

    Returns (table_name, rows_stored, rows_rejected) after the append.
    """
    ordered = load_order(specs)
    staging = f"{store.root}/_staging/append-{batch_id}-{uuid.uuid4().hex[:12]}"
    parents: dict[str, DataFrame] = {}
    staged: list[tuple[TableSpec, Staged]] = []
    for spec in ordered:
        stored_now = store.read(spec.name)
        if spec.name not in batch:
            parents[spec.name] = stored_now
            continue
        if spec.clean_locations:
            raise ValueError(f"table {spec.name} is rebuilt from all its points; reload it")
        rejects = reject_table(spec.name)
        previous = store.read(rejects) if store.exists(rejects) else None
        st = stage(spark, spec, batch[spec.name], parents, f"{staging}/{spec.name}", policy,
                   existing=stored_now, recheck=previous)
        parents[spec.name] = stored_now.unionByName(
            spark.read.schema(spec.schema).parquet(st.stored_path))
        staged.append((spec, st))
    for spec, st in staged:
        # Accepted rows first: after a stop in between, a row is in both tables, never in neither,
        # and running the batch again takes it out of the rejects.
        store.commit(spec.name, "append", [st.stored_path], spec.schema, {"batch": batch_id})
        rejects = reject_table(spec.name)
        if st.rejected_path or store.exists(rejects):
            store.commit(rejects, "replace", [st.rejected_path] if st.rejected_path else [],
                         spec.schema, {"batch": batch_id})
    return table_sizes(spark, store, [s.name for s, _ in staged])


def table_sizes(spark: SparkSession, store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, rows_stored, rows_rejected) of published tables."""
    rows = []
    for n in names:
        r = reject_table(n)
        rows.append((n, store.read(n).count(), store.read(r).count() if store.exists(r) else 0))
    return spark.createDataFrame(rows, "table_name string, rows_stored bigint, rows_rejected bigint")


def dependency_levels(ordered: list[TableSpec]) -> list[list[TableSpec]]:
    """Group parent-first ordered tables into levels; a table's parents all
    lie in earlier levels."""
    level: dict[str, int] = {}
    for s in ordered:
        level[s.name] = 1 + max((level[p] for p in s.parents if p != s.name), default=-1)
    out: list[list[TableSpec]] = [[] for _ in range(max(level.values(), default=-1) + 1)]
    for s in ordered:
        out[level[s.name]].append(s)
    return out


def store_for(spark: SparkSession, raw_dir: str, specs: list[TableSpec] = MARKETPLACE
              ) -> tuple[TableStore, str]:
    """The store that holds the load of ``raw_dir``, under the shared work folder."""
    load_id = inputs_fingerprint(spark, raw_dir, specs)
    return TableStore(spark, f"{work_dir(spark)}/marketplace/{load_id}"), load_id


def load_dataset(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                 specs: list[TableSpec] = MARKETPLACE, policy: str | None = None) -> DataFrame:
    """Load the raw tables found in ``raw_dir`` and return the load report."""
    default_store, load_id = store_for(spark, raw_dir, specs)
    return load_tables(spark, read_inputs(spark, raw_dir, specs), store or default_store,
                       load_id, specs, policy)


# Opened stored tables per (session, store folder): a load never changes once
# published, so its DataFrames can be reused by every later job.
_OPENED: dict[tuple[str, int, str], dict[str, DataFrame]] = {}


def stored_tables(spark: SparkSession, raw_dir: str, specs: list[TableSpec] = MARKETPLACE,
                  names: list[str] | None = None) -> dict[str, DataFrame]:
    """The stored tables of ``raw_dir``'s load, loading them first if needed.

    With ``names``, only these tables and those that their keys are checked against are loaded and
    returned. They are part of the same load, which any later call completes.
    """
    store, load_id = store_for(spark, raw_dir, specs)
    if names is not None:
        specs = with_parents(specs, names)
    key = (spark.sparkContext.applicationId, id(spark), store.root)
    opened = dict(_OPENED.get(key, {}))
    new = [s.name for s in specs if s.name not in opened]
    if not all((store.latest_info(n) or {}).get("load_id") == load_id for n in new):
        load_tables(spark, read_inputs(spark, raw_dir, specs), store, load_id, specs)
    for n in new:
        df = store.read(n)
        stats = (store.latest_info(n) or {}).get("stats") or {}
        if "rows_loaded" in stats:
            remember_rows(df, int(stats["rows_loaded"]))
        opened[n] = df
    _OPENED[key] = opened
    return {s.name: opened[s.name] for s in specs}


def with_parents(specs: list[TableSpec], names: list[str]) -> list[TableSpec]:
    """The specs of ``names`` and of all tables that they refer to, directly or through others."""
    needed = set(names)
    for s in reversed(load_order(specs)):
        if s.name in needed:
            needed.update(s.parents)
    return [s for s in specs if s.name in needed]


def output_store(spark: SparkSession, raw_dir: str) -> TableStore:
    """Where jobs over ``raw_dir`` publish their outputs (new table versions,
    reject tables, snapshots), beside the stored tables of its load."""
    store, _ = store_for(spark, raw_dir)
    return TableStore(spark, f"{store.root}/outputs")


def snapshot_store(spark: SparkSession, raw_dir: str) -> TableStore:
    """Where snapshots of results over ``raw_dir`` live. Unlike loads, it is
    keyed by the input folder, not by its content, so a snapshot stays as it
    was when the input files change until it is explicitly refreshed."""
    key = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{work_dir(spark)}/marketplace/snapshots/{key}")


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw table outside the load spec (Parquet, else headered CSV)."""
    base = f"{raw_dir.rstrip('/')}/{name}"
    fs = TableStore(spark, raw_dir).fs
    if fs.exists(base + ".parquet"):
        return spark.read.parquet(base + ".parquet")
    from mercato.sources.csv import read_csv
    return read_csv(spark, base + ".csv")


def report_json(report: DataFrame) -> str:
    return json.dumps([r.asDict() for r in report.collect()])
