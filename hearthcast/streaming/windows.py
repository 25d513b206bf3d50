"""Error metrics over event-time windows.

These are plain streaming aggregations. They have no watermark, so a late message still updates its
window. The state holds one row per window, so it grows with the time span rather than with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, window

from hearthcast.functions.metrics import mae, rmse
from hearthcast.functions.times import utc_hour
from hearthcast.models.forest import Forest, prediction
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.messages import (
    filter_labelled_requests,
    decode_monitor_results,
)
from hearthcast.operators.monitoring import in_thousands
from hearthcast.streaming.runs import StreamJob
from hearthcast.streaming.tables import BatchTable, get_latest_rows


class WindowedJob(StreamJob):
    """Writes the windows updated by each micro-batch to a table. The first column of ``schema`` is the key."""

    output_mode = "update"
    rereads_batch = False
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/windows", self.schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch)

    def windows(self) -> DataFrame:
        return get_latest_rows(self.table.read(), self.schema.split()[0])


class SlidingErrors(WindowedJob):
    """Computes the error monitor's MAE and RMSE, in $1,000s, over sliding windows."""

    schema = "window_start timestamp, samples long, mae_k double, rmse_k double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.window = window("record_ts", length, slide)

    def transform(self, results_df: DataFrame) -> DataFrame:
        error = in_thousands(col("error"))
        return (
            decode_monitor_results(results_df, ["error"])
            .groupBy(self.window)
            .agg(
                count("*").alias("samples"),
                mae(error).alias("mae_k"),
                rmse(error).alias("rmse_k"),
            )
            .select(
                col("window.start").alias("window_start"), "samples", "mae_k", "rmse_k"
            )
        )


class ShadowScoring(WindowedJob):
    """Scores labelled requests with the current and candidate models, and compares their errors per hour."""

    schema = "hour_start timestamp, n_requests long, current_mae double, candidate_mae double, candidate_wins long"

    def __init__(
        self, spark: SparkSession, folder: str, current: Forest, candidate: Forest
    ):
        super().__init__(spark, folder)
        self.models = {"current": current, "candidate": candidate}

    def transform(self, requests_df: DataFrame) -> DataFrame:
        features = list(
            dict.fromkeys(
                name for model in self.models.values() for name in model.feature_names
            )
        )
        absolute_errors = {
            name: F.abs(
                prediction(model, map_model_inputs(features)) - col("actual_price")
            )
            for name, model in self.models.items()
        }
        return (
            filter_labelled_requests(requests_df, features)
            .withColumns(absolute_errors)
            .groupBy(utc_hour("record_ts").alias("hour_start"))
            .agg(
                count("*").alias("n_requests"),
                avg("current").alias("current_mae"),
                avg("candidate").alias("candidate_mae"),
                count_if(col("candidate") < col("current")).alias("candidate_wins"),
            )
        )
