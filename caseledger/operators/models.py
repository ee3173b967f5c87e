"""Learned analytics over the logbook, trained and applied with Spark ML.

Training runs as distributed aggregations (Naive Bayes counts, logistic and
linear regression by tree-aggregated gradients); no data is collected to the
driver apart from the fitted coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.config import DROPOUT_MARK, FULL_LEVEL, SPECIALTY_VALUES
from caseledger.operators.activity import monthly_counts

HOLDOUT_BUCKETS = 5  # one response in five (by id hash) is held out to measure accuracy


def _is_holdout(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0


# ---------------------------------------------------------------- specialty from text

def specialty_text(current: DataFrame) -> DataFrame:
    """Procedure and diagnosis text with the exact standard specialty (null when not standard)."""
    return current.select(
        "response_id", "program_id", "specialty",
        F.lower(F.concat_ws(" ", "procedure", "diagnosis")).alias("text"),
        F.when(F.col("specialty").isin(*SPECIALTY_VALUES), F.col("specialty")).alias("label_text"),
    )


def specialty_model(num_features: int = 1 << 18) -> Pipeline:
    """Tokens of the text -> hashed term counts -> IDF -> multinomial Naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ])


def specialty_from_procedure(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on responses with a standard specialty, then predict one for the others.

    Returns (predictions for responses whose specialty is null or not standard,
    held-out evaluation rows with the true and predicted specialty).
    """
    data = specialty_text(current)
    known = data.where(F.col("label_text").isNotNull())
    train = known.where(~_is_holdout("response_id"))
    holdout = known.where(_is_holdout("response_id"))
    model = specialty_model().fit(train)
    labels = model.stages[0].labelsArray[0]
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_specialty", labels=labels)
    # The label indexer only serves training; prediction runs the text stages and the classifier.
    scorer = PipelineModel(stages=model.stages[1:])

    def predict(df: DataFrame) -> DataFrame:
        p = to_text.transform(scorer.transform(df))
        return p.withColumn("confidence", F.array_max(vector_to_array("probability")))

    unknown = data.where(F.col("label_text").isNull())
    filled = predict(unknown).select("response_id", "program_id", "specialty", "predicted_specialty", "confidence")
    evaluated = predict(holdout).select("response_id", F.col("label_text").alias("specialty"), "predicted_specialty")
    return filled, evaluated


# ---------------------------------------------------------------- dropout risk

FEATURES = ("n_rows", "n_months", "span_days", "max_gap_days", "observed_share", "full_share", "rows_per_month")


def resident_activity_features(current: DataFrame) -> DataFrame:
    """Logging-activity features per program and exact resident text, over all dated rows.

    The log is reduced once to one row per resident and surgery day; the gaps
    between days and every total come from those rows.  Level shares are over
    rows with a level.
    """
    rows = current.where(F.col("resident").isNotNull() & F.col("event_date").isNotNull())
    level = F.col("level")
    days = rows.groupBy("program_id", "resident", "event_date").agg(
        F.count(F.lit(1)).alias("k"),
        F.count(level).alias("k_level"),
        F.count_if(level == F.lit("OBSERVEI")).alias("k_observed"),
        F.count_if(level == F.lit(FULL_LEVEL)).alias("k_full"),
    )
    w = Window.partitionBy("program_id", "resident").orderBy("event_date")
    days = days.withColumn("gap", F.datediff("event_date", F.lag("event_date").over(w)))
    g = days.groupBy("program_id", "resident").agg(
        F.sum("k").alias("n_rows"),
        F.count_distinct(F.trunc("event_date", "month")).alias("n_months"),
        F.datediff(F.max("event_date"), F.min("event_date")).alias("span_days"),
        F.try_divide(F.sum("k_observed"), F.sum("k_level")).alias("observed_share"),
        F.try_divide(F.sum("k_full"), F.sum("k_level")).alias("full_share"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"),
    )
    g = g.withColumn("rows_per_month", F.col("n_rows") / F.greatest(F.col("n_months"), F.lit(1)))
    return g.select("program_id", "resident", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def dropout_risk_scores(current: DataFrame, residents: DataFrame, resolved: DataFrame) -> DataFrame:
    """Risk of dropping out for each active resolved roster resident, learned from marked dropouts.

    Labels come from the roster's exact dropout mark (any line of the name);
    features from the resident's logging activity.  Residents without log rows
    score on all-zero activity.
    """
    marks = residents.groupBy("program_id", F.col("name").alias("resident")).agg(
        F.max(F.coalesce(F.col("dropout_raw") == F.lit(DROPOUT_MARK), F.lit(False)).cast("double")).alias("label")
    )
    feats = resident_activity_features(current)
    train = marks.join(feats, ["program_id", "resident"], "inner")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    active = resolved.where(~F.col("dropped_out")).select("report_month", "program_id", F.col("name").alias("resident"), "cohort")
    scored_in = active.join(feats, ["program_id", "resident"], "left").na.fill(0.0, list(FEATURES))
    scored = model.transform(scored_in).withColumn("risk", vector_to_array("probability")[1])
    w = Window.partitionBy("report_month", "program_id").orderBy(F.col("risk").desc(), F.col("resident"))
    return scored.select(
        "report_month", "program_id", "resident", "cohort", "risk", F.row_number().over(w).cast("int").alias("risk_rank")
    )


# ---------------------------------------------------------------- volume forecast

LAGS = (1, 2, 3, 12)


def monthly_series(current: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Zero-filled calendar-month surgery counts per program, from its first to its last month, or ``through`` if that is later.

    Each program's monthly counts are gathered into one map (one entry per
    calendar month with rows, so bounded by the span of its history, not by
    its rows) and the month range is generated from its keys, so the log is
    read once for both the range and the counts.
    """
    m = monthly_counts(current)
    per_program = m.groupBy("program_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("counts"))
    months = F.map_keys("counts")
    spine = per_program.select(
        "program_id", "counts",
        F.explode(F.sequence(F.array_min(months), F.greatest(F.array_max(months), F.lit(through).cast("date")), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    n = F.coalesce(F.try_element_at("counts", F.col("month")), F.lit(0))
    return spine.select("program_id", "month", n.cast("double").alias("n"))


def _with_lags(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("program_id").orderBy("month")
    out = series
    for k in LAGS:
        out = out.withColumn(f"lag{k}", F.lag("n", k).over(w))
    return out


def monthly_volume_forecast(current: DataFrame, last_month: dt.date) -> DataFrame:
    """Surgery count per program in the month after ``last_month`` (its first day), from lagged monthly counts.

    Every program's series runs to ``last_month``, with zeros once it stopped
    logging; surgeries dated later are typing errors and left out.  One linear
    model for all, fitted on every month with a full set of lags, predicts the
    next month.  Programs whose history is too short for the lags, or all if
    none is long enough, fall back to their last month's count.  The
    series (one row per program and month) is checkpointed, since the fit,
    the extra month and the predictions all read it.
    """
    series = monthly_series(current.where(F.col("event_date") <= F.last_day(F.lit(last_month))), last_month).checkpoint()
    nxt = series.select("program_id").distinct().select(
        "program_id", F.add_months(F.lit(last_month), 1).alias("month"), F.lit(None).cast("double").alias("n")
    )
    full = _with_lags(series.unionByName(nxt))
    lag_cols = [f"lag{k}" for k in LAGS]
    train = full.where(F.col("n").isNotNull()).dropna(subset=lag_cols)
    target = full.where(F.col("n").isNull()).drop("n")
    if train.isEmpty():
        out = target.withColumn("prediction", F.lit(None).cast("double"))
    else:
        assembler = VectorAssembler(inputCols=lag_cols, outputCol="features")
        model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="n", regParam=0.1)]).fit(train)
        complete = model.transform(target.dropna(subset=lag_cols)).select("program_id", "month", "prediction")
        out = target.join(complete, ["program_id", "month"], "left")
    forecast = F.greatest(F.coalesce(F.col("prediction"), F.col("lag1"), F.lit(0.0)), F.lit(0.0))
    return out.select("program_id", "month", forecast.alias("forecast"), F.col("lag1").alias("last_n"))
