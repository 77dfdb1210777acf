"""Idempotent micro-batch sinks over published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.store import TableStore

BATCH = "_batch"


def append_batch(store: TableStore, name: str, df: DataFrame, batch_id: int, stream: str) -> None:
    """Append ``df`` as micro-batch ``batch_id`` of ``stream``, named by its checkpoint folder.

    A replayed batch isn't stored again, but it is read, since Spark has to commit the state that
    it computes along the way.
    """
    batch = {"stream": stream, "batch_id": batch_id}
    if any(batch.items() <= c.info.items() for c in store.commits(name)):
        df.write.format("noop").mode("overwrite").save()
        return
    store.write(name, df, "append" if store.exists(name) else "replace", batch)


class KeyedResult:
    """A result table kept current from streamed updates of its rows.

    Each micro-batch appends the new values of the keys it changed, tagged with the number of
    commits before it, so a batch costs only its own rows and a later stream counts as later.
    Reading takes the latest value of every key, a partial aggregation over the change rows.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str], stream: str = "",
                 compact_every: int = 50):
        self.store, self.name, self.keys, self.stream = store, name, keys, stream
        self.compact_every = compact_every

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        version = len(self.store.commits(self.name))
        append_batch(self.store, self.name, updates.withColumn(BATCH, F.lit(version)), batch_id,
                     self.stream)
        if self.compact_every and version % self.compact_every == self.compact_every - 1:
            self.compact(version + 1)

    def compact(self, version: int) -> None:
        """Replace the change rows by one row per key, in one commit, so reads
        stay proportional to the number of keys."""
        latest = self.read().withColumn(BATCH, F.lit(version))
        self.store.write(self.name, latest, "replace", {"compacted": True})

    def read(self) -> DataFrame:
        changes = self.store.read(self.name)
        values = [c for c in changes.columns if c not in self.keys and c != BATCH]
        latest = (changes.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v")))
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def run_available(query) -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """Files of ``folder`` as a stream, oldest first, a few per micro-batch."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))
