"""One-pass approximate summaries, cheap enough to refresh often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.config import SPECIALTY_VALUES
from caseledger.functions.dates import year_label

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: items kept per group and items tracked; the count
# error is a small multiple of N / tracked, well under 0.001 N.
TOP_ITEMS = 400
TRACKED_ITEMS = 20_000
# Shares at or above this estimate are listed.  It lies between the share
# that must be listed (0.01) and the share that must not be (0.009), further
# from each than the sketch error.
SHARE_CUTOFF = 0.0095


def approx_distinct_patients(current: DataFrame) -> DataFrame:
    """Estimated distinct patient records per program and academic year."""
    rows = current.where(F.col("event_date").isNotNull() & F.col("record_no").isNotNull())
    return rows.groupBy("program_id", year_label("event_date").alias("year_label")).agg(
        F.approx_count_distinct("record_no", rsd=DISTINCT_RSD).cast("double").alias("approx_records")
    )


def approx_volume_quantiles(month_activity: DataFrame) -> DataFrame:
    """Median and 90th percentile of monthly surgeries per resident, per program and academic year."""
    g = month_activity.groupBy("program_id", year_label("month").alias("year_label")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("n", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return g.select(
        "program_id", "year_label", "n_values",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
    )


def frequent_procedures(current: DataFrame) -> DataFrame:
    """Procedure texts holding at least about 1% of a standard specialty's responses.

    A frequent-items sketch per specialty finds them in one aggregation pass;
    ``share`` is the sketch's count estimate over the specialty's responses.
    """
    rows = current.where(F.col("specialty").isin(*SPECIALTY_VALUES))
    g = rows.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(procedure, {TOP_ITEMS}, {TRACKED_ITEMS})").alias("top"),
    )
    items = g.select("specialty", "total", F.explode("top").alias("item"))
    items = items.where(F.col("item.item").isNotNull())
    out = items.select(
        "specialty", F.col("item.item").alias("procedure"), (F.col("item.count") / F.col("total")).alias("share")
    )
    return out.where(F.col("share") >= SHARE_CUTOFF)
