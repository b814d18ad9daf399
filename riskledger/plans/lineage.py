"""Jobs that follow single rows: from landed records to gold, and from one exported version to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.operators.cleaning import impute_median_approx, normalize_records, standardize_export_rows
from riskledger.operators.enrich import month_label
from riskledger.sources.tables import write_table
from riskledger.vocab import RAW_TEXT_COLUMNS


def trace_records_to_gold(records: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Say for each landed record whether it counts in the monthly gold table, where, and what cleaning changed.

    Every row first gets a number of its own and is saved with it.  The row
    that counts for an incident is then the least by (_seq, number), which
    picks one of several identical rows.  Rows meet that choice by their
    number, so an incident with very many copies is no hot key.
    """
    landed = write_table(records.withColumn("_row", F.monotonically_increasing_id()), f"{out_dir}/numbered_records", fmt)
    counted = landed.groupBy("incident_id").agg(F.min(F.struct("_seq", "_row"))["_row"].alias("_row")).select("_row", F.lit(True).alias("_counted"))
    given = landed.withColumns({"_region": F.col("region"), "_date": F.col("date_occurred")})
    cleaned = normalize_records(impute_median_approx(given)).join(counted, "_row", "left")
    counts = F.coalesce("_counted", F.lit(False))
    altered = {
        "region": ~F.col("region").eqNullSafe(F.col("_region")),
        "date_occurred": F.col("date_occurred").isNull() & F.col("_date").isNotNull(),
        "financial_impact_eur": F.col("imputed"),
    }
    names = F.array_compact(F.array(*[F.when(counts & changed, F.lit(name)) for name, changed in altered.items()]))
    return cleaned.select(
        "_seq",
        "incident_id",
        counts.alias("counted"),
        F.when(counts, month_label("date_occurred")).alias("month"),
        F.when(counts, F.col("risk_category")).alias("risk_category"),
        names.alias("changes"),
    )


SHOWN_COLUMNS = ["status", "resolution_days", "financial_impact_eur"]


def export_version_changes(raw: DataFrame, out_dir: str, ranges: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Which standardised columns changed from one exported version of an incident to the next.

    Rows are cut into ranges of (incident_id, exported_at, _seq), so a single
    incident with very many versions spreads over many tasks.  Rows are
    compared with their neighbour inside a range; the last row of each range
    is passed on to the first of the next.  Copies equal the row before them
    and so give no change.  Descriptions move as digests.
    """
    order = ["incident_id", "exported_at", "_seq"]
    ranges = ranges or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = standardize_export_rows(raw, carry=("exported_at",)).withColumn("description", F.unhex(F.sha2("description", 256)))
    cut = rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    cut = write_table(cut, f"{out_dir}/ordered_versions", fmt)  # fixes which range each row is in

    version = F.struct(*RAW_TEXT_COLUMNS, "_seq")
    last = cut.groupBy("_range").agg(F.max_by(version, F.struct(*order)).alias("_last"))  # a row for each range
    passed_on = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_passed"))
    within = Window.partitionBy("_range").orderBy(*order)
    compared = cut.withColumns({"_before": F.lag(version).over(within), "_nth": F.row_number().over(within)}).join(F.broadcast(passed_on), "_range")
    compared = compared.withColumn("_before", F.when(F.col("_nth") == 1, F.col("_passed")).otherwise(F.col("_before")))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in RAW_TEXT_COLUMNS]))
    return (
        compared.where(F.col("_before.incident_id") == F.col("incident_id"))
        .withColumn("changed_columns", changed)
        .where(F.size("changed_columns") > 0)
        .select(
            "incident_id",
            F.col("_before._seq").alias("previous_seq"),
            "_seq",
            "exported_at",
            "changed_columns",
            *[c for name in SHOWN_COLUMNS for c in (F.col(f"_before.{name}").alias(f"old_{name}"), F.col(name).alias(f"new_{name}"))],
        )
    )
