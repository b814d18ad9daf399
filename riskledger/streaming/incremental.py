"""Stateful streaming jobs, exactly once across stops and restarts.

* Silver upsert and daily export counts keep their per-key state in Spark's
  state store (a streaming ``min_by`` aggregate; deduplicated pairs counted
  per date), so a micro-batch looks up only the keys it contains.
* The monthly gold table keeps each incident's first record in the state
  store, too.  What a batch changes goes into partition ``batch_id=N`` of small
  ledgers (replaced when a batch is replayed), and the gold table is built from
  those deltas and mergeable quantile sketches of the amounts.

Every job writes its emitted rows per batch into ``batch_id=N`` partitions,
so a batch replayed after a lost commit rewrites its own output only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.functions.money import as_decimal
from riskledger.functions.text import utc_date
from riskledger.operators.cleaning import first_per_key, normalize_records
from riskledger.operators.enrich import month_label, severity_score
from riskledger.operators.lookup import attach_stats
from riskledger.schemas import RAW_EXPORT_SCHEMA, RECORD_SCHEMA
from riskledger.sources.tables import write_table
from riskledger.streaming.batches import BatchTable, read_stream, run_until_done

# Accuracy parameter of the per-pair quantile sketches (normalised rank error about 0.1%).
SKETCH_K = 2000

SILVER_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("date_occurred", T.DateType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("financial_impact_eur", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("severity_score", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("_seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def silver_first_records(batch: DataFrame) -> DataFrame:
    """The lowest-_seq record per incident in a batch, with the silver rules (no imputation)."""
    return first_per_key(silver_projection(batch), "incident_id", "_seq")


def silver_projection(records: DataFrame) -> DataFrame:
    """Silver columns of each record (normalised region and date, score, month), no de-duplication."""
    normalized = normalize_records(records)
    return normalized.withColumn("severity_score", severity_score("severity", default=4)).withColumn(
        "month", month_label("date_occurred")
    ).select(*[f.name for f in SILVER_STREAM_SCHEMA.fields])


def first_record_updates(records: DataFrame) -> DataFrame:
    """Streaming aggregate: per incident, the lowest-_seq record seen so far.

    Spark keeps one state row per incident in its state store, so a
    micro-batch looks up only the incidents it contains; in update mode each
    batch emits the current first record of every incident it touched.
    """
    cols = [f.name for f in SILVER_STREAM_SCHEMA.fields]
    projected = silver_projection(records)
    return projected.groupBy("incident_id").agg(F.min_by(F.struct(*cols), F.col("_seq")).alias("_first")).select("_first.*")


def stream_silver_upsert(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one silver row per incident, its lowest-_seq record, as records stream in.

    Each batch's emitted first records go to partition ``batch_id=N`` (a
    replayed batch rewrites its own partition); an incident touched by several
    batches appears once per batch with the then-current first record, and
    the table is read back keeping the lowest ``_seq`` per incident, so later
    records of a known incident change nothing.
    """
    silver = BatchTable(f"{out_dir}/silver", SILVER_STREAM_SCHEMA, merge=first_per_key)
    updates = first_record_updates(read_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger))
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: silver.write(batch, batch_id))
    run_until_done(writer, f"{out_dir}/checkpoint")
    return first_per_key(silver.read(spark), "incident_id", "_seq")


GOLD_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("known_n", T.LongType()),
        T.StructField("known_sum", T.DecimalType(38, 6)),
        T.StructField("null_n", T.LongType()),
        T.StructField("score_sum", T.LongType()),
    ]
)
SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("risk_category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)
#: First records as they were chosen, batch by batch.  ``arrived`` is the time of the batch that brought the record.
FIRST_RECORD_SCHEMA = T.StructType(
    [f for f in SILVER_STREAM_SCHEMA.fields if f.name in ("incident_id", "_seq", "month", "risk_category", "severity", "severity_score", "financial_impact_eur")]
    + [T.StructField("arrived", T.TimestampType()), T.StructField("replaces", T.BooleanType())]
)


def sum_deltas(deltas: DataFrame) -> DataFrame:
    """One row per (month, category, severity) with the sums of all changes."""
    return deltas.groupBy("month", "risk_category", "severity").agg(*[F.sum(c).alias(c) for c in ("n", "known_n", "known_sum", "null_n", "score_sum")])


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One amount sketch per (category, severity)."""
    return sketches.groupBy("risk_category", "severity").agg(F.kll_merge_agg_double("sketch").alias("sketch"))


def gold_from_deltas(deltas: DataFrame, sketches: DataFrame) -> DataFrame:
    """Monthly category gold from per-(month, category, severity) deltas and per-pair amount sketches.

    A silver row with a null amount takes its pair's approximate median (an
    observed value from the merged sketch), as the batch silver does.
    """
    fills = merge_sketches(sketches).select("risk_category", "severity", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("_fill"))
    totals = sum_deltas(deltas).where("n > 0")
    filled = attach_stats(totals, fills.where(F.col("risk_category").isNotNull() & F.col("severity").isNotNull()), ["risk_category", "severity"])
    has_fill = F.col("_fill").isNotNull() & (F.col("null_n") > 0)
    part_sum = F.when(F.col("known_n") > 0, F.col("known_sum")).otherwise(F.lit(0).cast("decimal(38,6)")) + F.when(
        has_fill, as_decimal(F.col("_fill")) * F.col("null_n")
    ).otherwise(F.lit(0).cast("decimal(38,6)"))
    valued = F.col("known_n") + F.when(has_fill, F.col("null_n")).otherwise(F.lit(0))
    return (
        filled.groupBy("month", "risk_category")
        .agg(
            F.sum("n").cast("long").alias("incident_count"),
            F.sum(part_sum).alias("_sum"),
            F.sum(valued).alias("_valued"),
            F.sum("score_sum").alias("_score"),
        )
        .select(
            "month",
            "risk_category",
            "incident_count",
            F.when(F.col("_valued") > 0, F.round(F.col("_sum"), 2)).cast("double").alias("total_impact_eur"),
            F.round(F.col("_score").cast("decimal(38,6)") / F.col("incident_count").cast("decimal(38,6)"), 2)
            .cast("double")
            .alias("avg_severity_score"),
        )
        .orderBy("month", "risk_category")
    )


def new_first_records(records: DataFrame) -> DataFrame:
    """Streaming aggregate: the incidents whose first record (lowest ``_seq``) came with this micro-batch.

    The state store holds the first record of each incident with its time of
    arrival, which all records of a micro-batch share, so the incidents that a
    batch leaves as they were fall out here.  ``replaces`` marks incidents that
    had another first record before.
    """
    now = F.current_timestamp()
    fields = [f.name for f in FIRST_RECORD_SCHEMA.fields if f.name != "replaces"]
    rows = silver_projection(records).withColumn("arrived", now).select(*fields)
    firsts = rows.groupBy("incident_id").agg(
        F.min_by(F.struct(*fields), F.struct("_seq", "arrived")).alias("first"), F.min("arrived").alias("_from"), F.max("arrived").alias("_to")
    )
    return firsts.where(F.col("first.arrived") == now).select("first.*", (F.col("_from") != F.col("_to")).alias("replaces"))


class MonthlyGold:
    """The ledgers behind the streamed monthly gold table, and the table itself.

    ``amount_sketches`` holds sketches of every amount per (category, severity),
    repeated incidents included; ``first_records`` the records that count; and
    ``gold_deltas`` what they add to each (month, category, severity).  A
    replayed batch rewrites its own partitions only.
    """

    def __init__(self, out_dir: str):
        self.sketches = BatchTable(f"{out_dir}/amount_sketches", SKETCH_SCHEMA, merge=merge_sketches)
        self.firsts = BatchTable(f"{out_dir}/first_records", FIRST_RECORD_SCHEMA, merge=first_per_key)
        self.deltas = BatchTable(f"{out_dir}/gold_deltas", GOLD_DELTA_SCHEMA, merge=sum_deltas)
        self.path = f"{out_dir}/gold_monthly_risk_summary"

    def add_amounts(self, records: DataFrame, batch_id: int) -> None:
        """Sketch the amounts of a batch of records."""
        known = records.dropna(subset=["risk_category", "severity", "financial_impact_eur"])
        self.sketches.write(known.groupBy("risk_category", "severity").agg(F.kll_sketch_agg_double("financial_impact_eur", SKETCH_K).alias("sketch")), batch_id)

    def add_first_records(self, firsts: DataFrame, batch_id: int) -> None:
        """Count new first records, and take back those that they replace.

        Earlier batches are read only where something is replaced, that is
        where a record arrived after one with a higher ``_seq``.
        """
        added = self.firsts.write(firsts, batch_id)
        changes = added.withColumn("weight", F.lit(1))
        replaced = added.where("replaces").select("incident_id")
        if not replaced.isEmpty():
            earlier = self.firsts.read(added.sparkSession, before=batch_id).join(replaced, "incident_id", "left_semi")
            changes = changes.unionByName(first_per_key(earlier).withColumn("weight", F.lit(-1)))
        amount, weight = F.col("financial_impact_eur"), F.col("weight")
        self.deltas.write(
            changes.groupBy("month", "risk_category", "severity").agg(
                F.sum(weight).alias("n"),
                F.coalesce(F.sum(F.when(amount.isNotNull(), weight)), F.lit(0)).alias("known_n"),
                F.coalesce(F.sum(as_decimal(amount) * weight), F.lit(0)).cast("decimal(38,6)").alias("known_sum"),
                F.coalesce(F.sum(F.when(amount.isNull(), weight)), F.lit(0)).alias("null_n"),
                F.sum(F.col("severity_score") * weight).cast("long").alias("score_sum"),
            ),
            batch_id,
        )

    def publish(self, spark: SparkSession) -> DataFrame:
        """Build the gold table from the ledgers."""
        return write_table(gold_from_deltas(self.deltas.read(spark), self.sketches.read(spark)), self.path)


def stream_gold_monthly(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the monthly category gold table up to date with the records that have arrived, in whatever order.

    Two streams follow the source: one sketches the amounts, one keeps the
    first record of each incident.  The table is published when both have
    taken in all that is there.
    """
    gold = MonthlyGold(out_dir)
    records = read_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)
    amounts = records.select("risk_category", "severity", "financial_impact_eur")
    run_until_done(amounts.writeStream.foreachBatch(gold.add_amounts), f"{out_dir}/checkpoint-amounts")
    run_until_done(new_first_records(records).writeStream.outputMode("update").foreachBatch(gold.add_first_records), f"{out_dir}/checkpoint")
    return gold.publish(spark)


COUNT_UPDATE_SCHEMA = T.StructType(
    [T.StructField("export_date", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("incidents", T.LongType())]
)


def daily_count_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per UTC export date, distinct _seq values and distinct incidents so far.

    Every row contributes a ('row', date, _seq) and an ('incident', date,
    incident_id) pair; the state store drops pairs seen before (rows sharing
    a _seq are copies, so a _seq has one export date), and the remaining
    pairs are counted per date.  No watermark: a row counts however late it
    arrives.  In update mode each batch emits the cumulative counts of the
    dates it touched.
    """
    pairs = rows.select(
        utc_date("exported_at").alias("export_date"),
        F.explode(
            F.array(
                F.struct(F.lit("row").alias("kind"), F.col("_seq").cast("string").alias("key")),
                F.struct(F.lit("incident").alias("kind"), F.col("incident_id").alias("key")),
            )
        ).alias("_p"),
    ).select("export_date", "_p.kind", "_p.key")
    return (
        pairs.dropDuplicates(["kind", "export_date", "key"])
        .groupBy("export_date")
        .agg(F.count_if(F.col("kind") == "row").alias("rows"), F.count_if(F.col("kind") == "incident").alias("incidents"))
    )


def latest_counts(updates: DataFrame) -> DataFrame:
    """The latest counts of every date; counts only grow."""
    return updates.groupBy("export_date").agg(F.max("rows").alias("rows"), F.max("incidents").alias("incidents"))


def stream_daily_export_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC export date, distinct rows (_seq) and distinct incidents, kept current as rows arrive.

    Each batch's updated counts go to partition ``batch_id=N`` (a replayed
    batch rewrites its own partition) and the served table, the latest
    (largest, as counts only grow) count of every date, is rewritten; it has
    one row per date, so the rewrite stays small.
    """
    updates = BatchTable(f"{out_dir}/count_updates", COUNT_UPDATE_SCHEMA, merge=latest_counts)
    counts_path = f"{out_dir}/daily_export_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch, batch_id)
        latest = latest_counts(updates.read(batch.sparkSession))
        write_table(latest.orderBy("export_date"), counts_path)

    stream = read_stream(spark, source, RAW_EXPORT_SCHEMA, max_files_per_trigger)
    run_until_done(daily_count_updates(stream).writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint")
    return spark.read.parquet(counts_path)
