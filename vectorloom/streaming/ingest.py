"""Continuous ingest: feed and delete requests arrive as streams, collections stay current.

Both streams are tagged and merged into one streaming query.  Each
micro-batch (``foreachBatch``) works incrementally:

1. its raw rows go to an epoch-keyed request log (replays never double them);
2. the small table of the lowest batch of every collection without a declared
   vector length is updated, which fixes those lengths;
3. new upserts are validated (invalid ones quarantined with their reason) and
   folded into the *winners* table -- per (collection, id) the request with
   the greatest (batch_no, pos) so far, deleted or not, so a late upsert never
   overwrites a newer version and a deleted record is not resurrected by an
   older one;
4. new valid deletes join the delete table;
5. winners minus everything the delete table removes (batch rule: a delete
   only removes records written at or before its batch) is committed as one
   new complete snapshot per collection.

Work per micro-batch is the new rows plus one pass over the current state,
not the whole history.  When a late row moves a collection's lowest batch and
so changes its vector length, earlier verdicts may change: that micro-batch
re-folds the whole log instead, which keeps the result exact.

Source offsets are checkpointed by Structured Streaming in the shared folder,
so a stopped query resumes without loss or duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorloom.functions.vectors import has_non_finite
from vectorloom.operators.ingest import apply_deletes, latest_versions, valid_deletes, with_ids
from vectorloom.operators.validate import check_feed, invalid_requests, safe_name
from vectorloom.sources.schemas import DELETE_REQUESTS, DOC_FEED, RECORD, RECORD_COLUMNS
from vectorloom.sources.store import CollectionStore
from vectorloom.streaming.epochs import complete_attempt, read_epochs, write_epoch

_FEED_COLS = [f.name for f in DOC_FEED.fields]
_DELETE_COLS = [f.name for f in DELETE_REQUESTS.fields]

LOG = T.StructType(
    [T.StructField("source", T.StringType())]
    + [f for f in DOC_FEED.fields if f.name not in ("batch_no", "collection")]
    + [T.StructField("batch_no", T.LongType()), T.StructField("collection", T.StringType())]
    + [f for f in DELETE_REQUESTS.fields if f.name not in ("batch_no", "collection")]
)
LOW_ROWS = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("len", T.IntegerType()),
])
DELETES = T.StructType(DELETE_REQUESTS.fields + [T.StructField("reason", T.StringType())])


def _tag(df: DataFrame, source: str) -> DataFrame:
    cols = []
    for field in LOG.fields:
        if field.name == "source":
            cols.append(F.lit(source).alias("source"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class StreamIngest:
    """Keeps the collections of ``store_root`` current from feed and delete streams."""

    def __init__(self, spark: SparkSession, collections: DataFrame, store_root: str, work_dir: str):
        self.spark = spark
        self.collections = collections.cache()
        self.store = CollectionStore(spark, store_root)
        self.work_dir = work_dir
        self.log_dir = f"{work_dir}/log"
        self.quarantine_dir = f"{work_dir}/quarantine"
        self.checkpoint = f"{work_dir}/checkpoint"
        rows = collections.select("collection", "dim", safe_name(F.col("collection")).alias("safe")).collect()
        self.names = sorted(r["collection"] for r in rows if r["safe"])
        self.open_dims = sorted(r["collection"] for r in rows if r["dim"] is None)

    # -- durable tables, one complete attempt per epoch ------------------------------
    def _table(self, name: str, epoch: int) -> str:
        return f"{self.work_dir}/{name}/epoch={epoch:012d}"

    def _latest(self, name: str, before: int) -> str | None:
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(f"{self.work_dir}/{name}")
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return None
        epochs = sorted((s.getPath().getName() for s in fs.listStatus(base)), reverse=True)
        for e in epochs:
            if e.startswith("epoch=") and int(e.split("=")[1]) < before:
                found = complete_attempt(self.spark, f"{self.work_dir}/{name}/{e}")
                if found:
                    return found
        return None

    def _read(self, name: str, before: int, schema: T.StructType) -> DataFrame:
        path = self._latest(name, before)
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, epoch: int) -> DataFrame:
        write_epoch(df, f"{self.work_dir}/{name}", epoch)
        return self.spark.read.schema(df.schema).parquet(complete_attempt(self.spark, self._table(name, epoch)))

    # -- collection settings ---------------------------------------------------------
    def _low_rows(self, feed: DataFrame, before: DataFrame) -> DataFrame:
        """Requests of each open-dim collection's lowest batch so far, with their usable length.

        ``len`` is null for null, empty or non-finite vectors; those rows still
        mark the batch as present.  The table holds one batch per collection.
        """
        usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~has_non_finite(F.col("embedding"))
        rows = feed.where(F.col("collection").isin(*self.open_dims)) if self.open_dims else feed.limit(0)
        both = before.unionByName(
            rows.select("collection", "batch_no", "pos", F.when(usable, F.size("embedding")).alias("len"))
        )
        low = both.groupBy("collection").agg(F.min("batch_no").alias("low"))
        return (both.join(low, "collection").where(F.col("batch_no") == F.col("low")).drop("low")
                .dropDuplicates(["collection", "batch_no", "pos"]))

    def _info(self, low_rows: DataFrame) -> tuple[DataFrame, dict]:
        """Collection settings (dim, metric, name safety) and the dims they imply.

        Both inputs are small: the settings table, and one length histogram per
        open-dim collection.
        """
        counts = (low_rows.where(F.col("len").isNotNull()).groupBy("collection", "len")
                  .agg(F.count(F.lit(1)).alias("n")).collect())
        best: dict = {}
        for r in counts:
            cur = best.get(r["collection"])
            if cur is None or (r["n"], -r["len"]) > (cur[0], -cur[1]):
                best[r["collection"]] = (r["n"], r["len"])
        settings = self.collections.select("collection", "dim", "metric").collect()
        dims = {r["collection"]: r["dim"] if r["dim"] is not None else best.get(r["collection"], (0, None))[1]
                for r in settings}
        info = self.spark.createDataFrame(
            [(r["collection"], dims[r["collection"]], r["metric"] or "l2", r["collection"] in self.names)
             for r in settings],
            "collection string, dim int, metric string, safe boolean",
        )
        return info, dims

    # -- micro-batch -------------------------------------------------------------------
    def process(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, self.log_dir, epoch)
        batch = self.spark.read.schema(LOG).parquet(complete_attempt(self.spark, epoch_dir(self.log_dir, epoch)))
        feed = batch.where(F.col("source") == "feed").select(*_FEED_COLS)
        deletes = batch.where(F.col("source") == "delete").select(*_DELETE_COLS)

        low_prev = self._read("low_rows", epoch, LOW_ROWS)
        _, dims_prev = self._info(low_prev)
        low_now = self._write(self._low_rows(feed, low_prev), "low_rows", epoch)
        info, dims_now = self._info(low_now)

        if self._latest("winners", epoch) is not None and dims_now != dims_prev:
            self._refold(info, epoch)
            return
        checked = check_feed(feed, info)
        write_epoch(invalid_requests(checked), self.quarantine_dir, epoch)
        fresh = with_ids(checked.where(F.col("reason").isNull())).select(*RECORD_COLUMNS)
        winners = self._write(
            latest_versions(self._read("winners", epoch, RECORD).unionByName(fresh)).select(*RECORD_COLUMNS),
            "winners", epoch,
        )
        acting = self._write(
            self._read("deletes", epoch, DELETES).unionByName(
                valid_deletes(deletes, self.collections).select(*[f.name for f in DELETES.fields])),
            "deletes", epoch,
        )
        self.store.write(apply_deletes(winners, acting).select(*RECORD_COLUMNS), self.names)

    def _refold(self, info: DataFrame, epoch: int) -> None:
        """Exact fallback: rebuild winners and deletes from the whole log."""
        log = read_epochs(self.spark, self.log_dir, LOG)
        feed = log.where(F.col("source") == "feed").select(*_FEED_COLS)
        deletes = log.where(F.col("source") == "delete").select(*_DELETE_COLS)
        checked = check_feed(feed, info)
        write_epoch(invalid_requests(checked), self.quarantine_dir, epoch)
        fresh = with_ids(checked.where(F.col("reason").isNull())).select(*RECORD_COLUMNS)
        winners = self._write(latest_versions(fresh).select(*RECORD_COLUMNS), "winners", epoch)
        acting = self._write(
            valid_deletes(deletes, self.collections).select(*[f.name for f in DELETES.fields]), "deletes", epoch)
        self.store.write(apply_deletes(winners, acting).select(*RECORD_COLUMNS), self.names)

    def start(self, feed_stream: DataFrame, delete_stream: DataFrame, available_now: bool = True):
        tagged = _tag(feed_stream, "feed").unionByName(_tag(delete_stream, "delete"))
        writer = tagged.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def state(self) -> DataFrame:
        return self.store.open_all(self.names)

    def quarantine(self) -> DataFrame:
        return read_epochs(self.spark, self.quarantine_dir,
                           T.StructType([T.StructField("batch_no", T.LongType()), T.StructField("pos", T.LongType()),
                                         T.StructField("collection", T.StringType()),
                                         T.StructField("reason", T.StringType())]))


def epoch_dir(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:012d}"


def file_streams(spark: SparkSession, feed_dir: str, deletes_dir: str, files_per_trigger: int = 1,
                 delete_files_per_trigger: int | None = None):
    """Feed and delete streams over folders of Parquet files (arrival = file order).

    Each micro-batch commits whole snapshots, so it should take all the files that arrive together.
    """
    feed = spark.readStream.schema(DOC_FEED).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)
    deletes = (spark.readStream.schema(DELETE_REQUESTS)
               .option("maxFilesPerTrigger", delete_files_per_trigger or files_per_trigger).parquet(deletes_dir))
    return feed, deletes
