"""Choosing a pair of price models and their blend weight on held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import table_location, write_table
from ..sources.tables import nans_to_null, read_table

STEPS = 100  # weights between 0 and 1


def complete_hours(heldout: DataFrame) -> DataFrame:
    """(zone, split, ts, y, forecasts): hours with an actual and a forecast of every candidate model.

    ``forecasts`` maps models to values. A candidate has a forecast in both splits of its zone.
    """
    clean = nans_to_null(heldout)
    hour = ["zone", "split", F.col("delivery_start").alias("ts")]
    latest = clean.groupBy(*hour, "model").agg(F.max(F.struct("run_at", "forecast_eur_mwhe"))["forecast_eur_mwhe"].alias("yhat"))
    latest = latest.where(F.col("yhat").isNotNull())
    actual = clean.groupBy(*hour).agg(F.max("actual_eur_mwhe").alias("y")).where(F.col("y").isNotNull())
    candidates = latest.groupBy("zone", "model").agg(F.count_distinct("split").alias("splits")).where("splits = 2").drop("splits")
    wanted = candidates.groupBy("zone").agg(F.count("*").alias("models"))
    by_hour = latest.join(candidates, ["zone", "model"]).groupBy("zone", "split", "ts").agg(
        F.map_from_entries(F.collect_list(F.struct("model", "yhat"))).alias("forecasts"))
    return (by_hour.join(wanted, "zone").where(F.size("forecasts") == F.col("models")).drop("models")
            .join(actual, ["zone", "split", "ts"]))


def best_blend(validation: DataFrame) -> DataFrame:
    """Per zone the pair and weight with the lowest validation error: model_a, model_b, alpha, validation_rmse, n_validation.

    Three sums per pair give the error of every weight.
    """
    one = validation.select("zone", "ts", "y", F.explode("forecasts").alias("model_a", "a"), "forecasts")
    two = one.select("zone", "y", "model_a", "a", F.explode("forecasts").alias("model_b", "b")).where("model_a < model_b")
    ea, eb = F.col("y") - F.col("a"), F.col("y") - F.col("b")
    sums = two.groupBy("zone", "model_a", "model_b").agg(
        F.count("*").alias("n"), F.sum(ea * ea).alias("aa"), F.sum(eb * eb).alias("bb"), F.sum(ea * eb).alias("ab"))
    grid = sums.withColumn("alpha", F.explode(F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda i: i / STEPS)))
    mse = F.expr("(alpha * alpha * aa + (1 - alpha) * (1 - alpha) * bb + 2 * alpha * (1 - alpha) * ab) / n")
    grid = grid.withColumn("rmse", F.sqrt(F.greatest(mse, F.lit(0.0))))
    best = F.min(F.struct(F.round("rmse", 6).alias("rounded"), "model_a", "model_b", "alpha", F.col("rmse").alias("validation_rmse"),
                          F.col("n").alias("n_validation")))
    return grid.groupBy("zone").agg(best.alias("best")).select("zone", "best.*").drop("rounded")


def price_model_blend_search(spark: SparkSession, root: str) -> DataFrame:
    """The best blend of two models per zone by validation error, scored on test hours.

    The blended test predictions are written as a table.
    """
    hours = complete_hours(read_table(spark, root, "heldout_predictions"))
    best = best_blend(hours.where("split = 'validation'"))
    of = lambda name: F.element_at("forecasts", F.col(name))
    blended = hours.where("split = 'test'").join(best, "zone").withColumn(
        "yhat", F.col("alpha") * of("model_a") + (1 - F.col("alpha")) * of("model_b"))
    stored = write_table(blended.select("zone", "ts", "y", "yhat"), table_location(spark, "blended_test_predictions", root))
    error = F.col("y") - F.col("yhat")
    scores = stored.groupBy("zone").agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("test_rmse"), F.avg(F.abs(error)).alias("test_mae"),
        F.sum(error * error).alias("sse"), (F.var_pop("y") * F.count("*")).alias("sst"))
    return best.join(scores, "zone").select(
        "zone", "model_a", "model_b", "alpha", "n_validation", "validation_rmse", "n_test", "test_rmse", "test_mae",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("test_r2"))
