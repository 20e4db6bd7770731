"""Jobs that evaluate released models by comparing logged forecasts with actual discharge times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    sequence,
    struct,
    trim,
    when,
    year,
)

from staycast.functions.constants import constant_array
from staycast.functions.metrics import error_metrics, huber_loss, mae, quantile_columns
from staycast.functions.times import hours_between, next_midnight
from staycast.io.scratch import materialize
from staycast.io.small_tables import create_local_dataframe
from staycast.io.versions import publish
from staycast.models.calibration import calibrate
from staycast.operators.cohort import first_admissions
from staycast.operators.forecasts import (
    compare_with_discharges,
    distinct_forecasts,
    regression_metrics,
    standardised_actual,
)
from staycast.operators.joins import lookup
from staycast.operators.ordering import top_k_per_group
from staycast.operators.splits import random_order
from staycast.schema import EXPIRE_FLAG, LONG_STAY_HOURS, SEED
from staycast.sources.tables import read_table, released_models

SHORT_STAY_HOURS = 168
OLDEST_AGE_GROUP = 90
TIE_HOURS = 1e-6

_DUELS = (
    "model_a bigint, model_b bigint, n_shared bigint, mae_a double, mae_b double, "
    "wins_a bigint, wins_b bigint, n_ties bigint"
)


def _load_comparison(
    spark: SparkSession, data_dir: str, *admission_columns: str
) -> DataFrame:
    """Join each evaluable forecast to its outcome and to ``admission_columns`` from its admission's first record."""
    admissions = read_table(spark, data_dir, "admissions")
    return compare_with_discharges(
        distinct_forecasts(read_table(spark, data_dir, "forecasts")),
        released_models(spark, data_dir),
        first_admissions(admissions, "dischtime", *admission_columns),
        admissions.count(),
    )


def prediction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged predictions back to hours and compare them with the actual remaining length of stay."""
    return _load_comparison(spark, data_dir).select(
        "forecast_id",
        "model_id",
        "hadm_id",
        "charttime",
        "actual_hours",
        "predicted_hours",
        "error_hours",
    )


def evaluate_detailed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's error metrics in hours and R-squared, and write the ``comparison`` table."""
    comparison = publish(prediction_comparison(spark, data_dir), out_dir, "comparison")
    return comparison.groupBy("model_id").agg(*regression_metrics())


def huber_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Huber loss (the training objective) and MAE in its own standardised units."""
    error = col("pred_norm") - standardised_actual()
    return (
        _load_comparison(spark, data_dir)
        .groupBy("model_id")
        .agg(
            count("*").alias("n"),
            avg(huber_loss(error)).alias("huber_loss"),
            mae(error).alias("mae_norm"),
        )
    )


def prediction_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the axis limits for each model's plot of actual vs. predicted hours."""
    return (
        _load_comparison(spark, data_dir)
        .groupBy("model_id")
        .agg(
            F.min("actual_hours").alias("actual_min"),
            F.max("actual_hours").alias("actual_max"),
            F.min(least("actual_hours", "predicted_hours", lit(0.0))).alias("axis_min"),
            F.max(greatest("actual_hours", "predicted_hours")).alias("axis_max"),
        )
    )


def preview_predictions(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return each model's first ``n_rows`` predictions with the actual remaining hours."""
    preview = top_k_per_group(
        _load_comparison(spark, data_dir), ["model_id"], ["forecast_id"], n_rows
    )
    return preview.select(
        "model_id", "place", "forecast_id", "actual_hours", "predicted_hours"
    )


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 2D histogram of actual vs. predicted remaining time, using one-day bins."""
    day_bins = [
        floor(col(f"{axis}_hours") / 24).alias(f"{axis}_day")
        for axis in ("actual", "predicted")
    ]
    histogram = (
        _load_comparison(spark, data_dir)
        .groupBy("model_id", *day_bins)
        .agg(count("*").alias("n"))
    )
    return histogram.withColumn(
        "share",
        col("n") / F.sum("n").over(Window.partitionBy("model_id", "actual_day")),
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, n_points: int = 500, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of up to ``n_points`` forecasts per model for plotting."""
    columns = "forecast_id", "model_id", "actual_hours", "predicted_hours"
    points = materialize(_load_comparison(spark, data_dir).select(*columns), "points")
    totals = points.groupBy("model_id").agg(count("*").alias("n_total"))
    sampled = top_k_per_group(
        points, ["model_id"], random_order(["forecast_id"], seed), n_points
    )
    return sampled.join(totals, "model_id").select(*columns, "n_total")


def error_by_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by length-of-stay band: short, medium, long or unknown."""
    stay_hours = hours_between("admittime", "dischtime")
    band = (
        when(stay_hours >= LONG_STAY_HOURS, "long")
        .when(stay_hours >= SHORT_STAY_HOURS, "medium")
        .when(stay_hours >= 0, "short")
        .otherwise("unknown")
    )
    return (
        _load_comparison(spark, data_dir, "admittime")
        .groupBy("model_id", band.alias("length_band"))
        .agg(
            count("*").alias("n"),
            count_distinct("hadm_id").alias("n_stays"),
            *error_metrics(col("error_hours")),
        )
    )


def error_by_patient_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by gender, ten-year age group and outcome."""
    patients = read_table(spark, data_dir, "patients")
    gender = trim("gender")
    is_female = when(gender.isin("F", "f"), True).when(gender.isin("M", "m"), False)
    demographics = patients.groupBy("subject_id").agg(
        min_by(is_female, "row_id").alias("is_female"),
        min_by(year("dob"), "row_id").alias("birth_year"),
    )
    comparison = _load_comparison(spark, data_dir, "subject_id", EXPIRE_FLAG)
    enriched = lookup(
        comparison, demographics, ["subject_id"], "left", patients.count()
    )

    # Masked birth dates give the oldest patients an age of about 300, so the top age group is open-ended.
    age = year("charttime") - col("birth_year")
    dimensions = {
        "gender": when(col("is_female"), "F").when(~col("is_female"), "M"),
        "age": when(
            age >= 0, least(floor(age / 10) * 10, lit(OLDEST_AGE_GROUP)).cast("string")
        ),
        "outcome": when(col(EXPIRE_FLAG) == 1, "died").when(
            col(EXPIRE_FLAG) == 0, "survived"
        ),
    }
    groups = [
        struct(
            lit(dimension).alias("dimension"),
            coalesce(group, lit("unknown")).alias("group_name"),
        )
        for dimension, group in dimensions.items()
    ]
    return (
        enriched.select("model_id", "error_hours", inline(array(groups)))
        .groupBy("model_id", "dimension", "group_name")
        .agg(count("*").alias("n"), *error_metrics(col("error_hours")))
    )


def worst_predicted_stays(
    spark: SparkSession, data_dir: str, n_stays: int = 20
) -> DataFrame:
    """Return the stays with the highest MAE for each model. Ties at six decimal places are broken by ``hadm_id``."""
    error = col("error_hours")
    stay_metrics = (
        _load_comparison(spark, data_dir)
        .groupBy("model_id", "hadm_id")
        .agg(
            count("*").alias("n"),
            mae(error).alias("mae"),
            F.max(F.abs(error)).alias("max_abs_error"),
            avg(error).alias("bias"),
        )
    )
    worst_stays = top_k_per_group(
        stay_metrics, ["model_id"], [F.round("mae", 6).desc(), "hadm_id"], n_stays
    )
    return worst_stays.select("model_id", "place", *stay_metrics.columns[1:])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's maximum absolute error in hours and approximate quantiles from a mergeable sketch."""
    abs_error = F.abs("error_hours")
    return (
        _load_comparison(spark, data_dir)
        .groupBy("model_id")
        .agg(
            count("*").alias("n"),
            F.max(abs_error).alias("max_abs_error"),
            *quantile_columns(abs_error, (50, 90, 95, 99)),
        )
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the ``(hadm_id, charttime)`` keys both scored, using their latest forecast per key.

    To avoid a self-join, errors are pivoted to one row per key with a column per released model. Each model is then
    aggregated against all those columns in one pass, so model pairs are expanded only in the final totals.
    """
    error_cols = {
        model: f"error_{index}"
        for index, model in enumerate(released_models(spark, data_dir))
    }
    if not error_cols:
        return create_local_dataframe(spark, [], _DUELS)

    def get_latest_error(model: int) -> Column:
        return max_by(
            F.abs("error_hours"), when(col("model_id") == model, col("forecast_id"))
        )

    def build_pair_metrics(model: int) -> Column:
        error_a = col("error")
        error_b = col(error_cols[model])
        return struct(
            lit(model).cast("bigint").alias("model_b"),
            count(error_b).alias("n_shared"),
            avg(when(error_b.isNotNull(), error_a)).alias("mae_a"),
            avg(error_b).alias("mae_b"),
            count_if(error_b - error_a > TIE_HOURS).alias("wins_a"),
            count_if(error_a - error_b > TIE_HOURS).alias("wins_b"),
        )

    pivoted = _load_comparison(spark, data_dir).groupBy("hadm_id", "charttime")
    pivoted = pivoted.agg(
        *(get_latest_error(model).alias(name) for model, name in error_cols.items())
    )
    error_map = map_from_arrays(
        constant_array(error_cols, "bigint"), array(*error_cols.values())
    )
    scored = pivoted.select("*", explode(error_map).alias("model_a", "error")).filter(
        col("error").isNotNull()
    )
    totals = scored.groupBy("model_a").agg(
        array(*map(build_pair_metrics, error_cols)).alias("duels")
    )
    model_pairs = totals.select("model_a", inline("duels")).filter(
        "model_a < model_b AND n_shared > 0"
    )
    return model_pairs.withColumn(
        "n_ties", col("n_shared") - col("wins_a") - col("wins_b")
    )


def recalibrate_models(
    spark: SparkSession, data_dir: str, min_forecasts: int = 10
) -> DataFrame:
    """Recalibrate each model's intercept and slope against actual discharges, using a fit robust to outliers."""
    points = _load_comparison(spark, data_dir).select(
        "model_id", "pred_norm", standardised_actual().alias("label")
    )
    return calibrate(
        materialize(points, "calibration"),
        list(released_models(spark, data_dir)),
        min_forecasts,
    )


def backtest_daily_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest expected vs. actual daily discharge counts, using only the forecasts available as of each midnight.

    Census dates are the distinct ``scored_at`` dates. To avoid a range join, each stay's forecasts are reduced to one
    per model and effective date, then exploded over only the dates on which each is the latest forecast.
    """
    forecasts, admissions = (
        read_table(spark, data_dir, table) for table in ("forecasts", "admissions")
    )
    dates = materialize(
        forecasts.select(col("scored_at").cast("date").alias("census_date")).distinct(),
        "census-days",
    )
    date_range = dates.agg(F.min("census_date"), F.max("census_date")).first()
    start_date, end_date = (lit(day).cast("date") for day in date_range)
    stays = first_admissions(admissions, "admittime", "dischtime").dropna()
    comparison = compare_with_discharges(
        forecasts.dropna(), released_models(spark, data_dir), stays, admissions.count()
    )

    known_from = greatest(
        next_midnight(greatest("charttime", "scored_at", "admittime")), start_date
    )
    daily_forecasts = comparison.groupBy(
        "model_id", "hadm_id", "dischtime", known_from.alias("known_from")
    ).agg(
        F.max(struct("charttime", "forecast_id", "predicted_hours")).alias("forecast")
    )
    stay_window = Window.partitionBy("model_id", "hadm_id").orderBy("known_from")
    expiry_date = least(
        lead("known_from").over(stay_window), next_midnight(col("dischtime"))
    )
    known_until = least(date_sub(expiry_date, 1), end_date)
    intervals = daily_forecasts.withColumns(
        {"forecast": F.max("forecast").over(stay_window), "known_until": known_until}
    )
    census = intervals.filter(col("known_from") <= col("known_until")).select(
        "model_id",
        "dischtime",
        "forecast.*",
        explode(sequence("known_from", "known_until")).alias("census_date"),
    )

    is_expected = col("predicted_hours") <= hours_between("charttime", "day_end")
    is_discharged = col("dischtime") <= col("day_end")
    census = census.withColumn(
        "day_end", date_add("census_date", 1).cast("timestamp_ntz")
    )
    counts = census.groupBy("model_id", "census_date").agg(
        count("*").alias("n_stays"),
        count_if(is_expected).alias("n_expected"),
        count_if(is_discharged).alias("n_actual"),
        count_if(is_expected & is_discharged).alias("n_both"),
    )
    return counts.join(dates, "census_date", "semi").select(counts.columns)
