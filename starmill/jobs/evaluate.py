"""The evaluation stage: score held-out ratings once, then derive every metric from the scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmill.functions.stars import star_counts
from starmill.model.factors import FactorModel
from starmill.operators import metrics, spread
from starmill.operators.selection import PAIR_KEY
from starmill.storage.published import publish_tables


def evaluate(model: FactorModel, test: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the scored test set and each metric as separate tables under `output`."""
    spark = test.sparkSession
    tables = publish_tables(
        spark, output, {"scored": model.predict(test.select(*PAIR_KEY, "rating"))}
    )
    scored = tables["scored"]
    metric_tables = {
        "error": metrics.compute_rmse(scored),
        "confusion": metrics.confusion(scored),
        "accuracy": metrics.accuracy(scored),
        "quartiles": spread.five_number_summary(scored),
        "density": spread.compute_binned_density(scored),
        "violin": spread.estimate_kernel_density(scored),
    }
    return tables | publish_tables(spark, output, metric_tables)


def build_evaluation_summary(
    tables: Mapping[str, DataFrame], test: DataFrame
) -> DataFrame:
    """Return one confusion matrix row per actual rating, with counts and overall metrics."""
    predicted_counts = star_counts("predicted", weight="n", prefix="predicted")
    confusion_matrix = (
        tables["confusion"]
        .groupBy(col("actual").alias("rating"))
        .agg(F.sum("n").alias("n_scored"), *predicted_counts)
    )
    accuracy = tables["accuracy"].filter("star_rule = 'truncate'").select("accuracy")
    return confusion_matrix.join(
        test.groupBy("rating").count(), "rating", "left"
    ).select(
        "rating",
        coalesce("count", lit(0)).alias("n_test"),
        *confusion_matrix.drop("rating").columns,
        tables["error"].select("rmse").scalar().alias("rmse"),
        accuracy.scalar().alias("accuracy"),
    )
