"""Online ridge regression of prices on the labelled stream, with exponential decay of older hours.

Least squares needs only a compact factor of the data: any matrix with the same Gram matrix. Tasks reduce
their requests to one factor per hour, and factors are merged by stacking and refactorizing them. A late
request or a restart therefore affects only its own hour. Raw values are never squared, so a request with
extreme values causes neither overflow nor loss of precision for other requests.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit, timestamp_millis, unix_millis

from hearthcast.functions.times import utc_hour
from hearthcast.models.forest import Forest, prediction
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.messages import filter_labelled_requests
from hearthcast.storage import Files
from hearthcast.streaming.runs import StreamJob
from hearthcast.streaming.tables import BatchTable

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The published model excludes hours whose weight has decayed below this, well under double precision.
_MIN_DECAY_WEIGHT = 1e-30

# Factors are divided by this power of two, which is exact and keeps norms of many near-maximum doubles finite.
_SCALE = 2.0**40

_FACTOR_SCHEMA = "hour_ms long, n long, factor array<double>"


def compute_pivoted_qr(
    matrix: np.ndarray, n_pivots: int | None = None
) -> tuple[np.ndarray, list[int]]:
    """Return the R factor of a Householder QR of ``matrix`` and the column order that makes it triangular.

    Each step pivots on the largest absolute entry in the first ``n_pivots`` columns, so a row with extreme
    values does not degrade the precision of the others (Powell and Reid, 1969).
    """
    remaining, factor, pivots = matrix.copy(), [], []
    while (magnitudes := np.abs(remaining[:, :n_pivots])).any():
        row, column = np.unravel_index(magnitudes.argmax(), magnitudes.shape)
        reflector = remaining[:, column] / remaining[row, column]
        reflector[row] += np.linalg.norm(reflector)
        remaining -= np.outer(
            reflector, reflector @ remaining * (2 / (reflector @ reflector))
        )
        factor.append(remaining[row].copy())
        pivots.append(column)
        remaining[row] = remaining[:, column] = 0
    return np.array(factor).reshape(-1, matrix.shape[1]), pivots


def _merge_hourly_factors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge the input into one factor per hour, treating each request as a single-row factor."""
    factors_by_hour: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        hours = batch["hour_ms"].to_numpy()
        for hour in np.unique(hours).tolist():
            hour_batch = batch.filter(hours == hour)
            n, factor = factors_by_hour.get(hour, (0, np.empty((0, width))))
            rows = hour_batch["factor"].flatten().to_numpy().reshape(-1, width)
            factors_by_hour[hour] = (
                n + int(hour_batch["n"].to_numpy().sum()),
                compute_pivoted_qr(np.vstack([factor, rows]))[0],
            )
    if factors_by_hour:
        counts, factors = zip(*factors_by_hour.values())
        yield pa.record_batch(
            {
                "hour_ms": list(factors_by_hour),
                "n": counts,
                "factor": [matrix.ravel() for matrix in factors],
            }
        )


class OnlineLearner(StreamJob):
    """Publishes the current formula as ``formula.json``, and compares each hour's with the ``served`` forest.

    The columns of a factor are a constant, the features, the price and the forest's error.
    """

    rereads_batch = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        served: Forest,
        decay: float = 0.95,
        ridge: float = 1.0,
    ):
        super().__init__(spark, folder)
        self.served = served
        self.fading = decay
        self.ridge = ridge
        self.features = list(served.feature_names)
        self.width = len(self.features) + 3
        self.hours = BatchTable(spark, f"{folder}/hours", _FACTOR_SCHEMA)

    def transform(self, requests_df: DataFrame) -> DataFrame:
        error = prediction(self.served, map_model_inputs(self.features)) - col(
            "actual_price"
        )
        terms = [lit(1.0), *map(col, self.features), col("actual_price"), error]
        return filter_labelled_requests(requests_df, self.features).select(
            unix_millis(utc_hour("record_ts")).alias("hour_ms"),
            lit(1).alias("n"),
            array(*(term / _SCALE for term in terms)).alias("factor"),
        )

    def _merged(self, factors_df: DataFrame) -> DataFrame:
        width = self.width
        return factors_df.mapInArrow(
            lambda batches: _merge_hourly_factors(batches, width), _FACTOR_SCHEMA
        )

    def _by_hour(self) -> DataFrame:
        return self._merged(self.hours.read().repartition("hour_ms"))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(
            batch_id, self._merged(self._merged(batch_df).repartition("hour_ms"))
        )
        latest_hours = (
            self._by_hour()
            .orderBy(desc("hour_ms"))
            .take(int(math.log(_MIN_DECAY_WEIGHT, self.fading)))
        )
        cumulative_factor = np.empty((0, self.width))
        for row in reversed(latest_hours):
            cumulative_factor = self._learn(
                cumulative_factor, np.reshape(row.factor, (-1, self.width))
            )
        if latest_hours:
            intercept, *coefficients = self._formula(cumulative_factor).tolist()
            model = {
                "intercept": intercept,
                "coefficients": dict(zip(self.features, coefficients)),
            }
            Files(self.spark).publish_json(f"{self.folder}/formula.json", model)

    def _learn(
        self, cumulative_factor: np.ndarray, hour_factor: np.ndarray
    ) -> np.ndarray:
        return compute_pivoted_qr(
            np.vstack([math.sqrt(self.fading) * cumulative_factor, hour_factor])
        )[0]

    def _formula(self, cumulative_factor: np.ndarray) -> np.ndarray:
        """Solve the ridge regression and return the unpenalized intercept followed by the coefficients."""
        n_terms = len(self.features) + 1
        penalty = math.sqrt(self.ridge) / _SCALE * np.eye(n_terms - 1, self.width, 1)
        factor, pivots = compute_pivoted_qr(
            np.vstack([cumulative_factor, penalty]), n_terms
        )
        solution = np.zeros(n_terms)
        solution[pivots] = np.linalg.solve(factor[:, pivots], factor[:, n_terms])
        return solution

    def comparison(self) -> DataFrame:
        """Return hourly RMSE for the forest and the linear model fitted on prior hours. Collects one row per hour."""
        cumulative_factor = np.empty((0, self.width))
        n_learned = 0
        report = []
        for hour_ms, n, flat_factor in sorted(self._by_hour().collect()):
            hour_factor = np.reshape(flat_factor, (-1, self.width))
            scale = _SCALE / math.sqrt(n)
            online_rmse = (
                math.hypot(*hour_factor @ [*self._formula(cumulative_factor), -1, 0])
                * scale
                if n_learned
                else None
            )
            metrics = {
                "online_rmse": online_rmse,
                "served_rmse": math.hypot(*hour_factor[:, -1]) * scale,
            }
            report.append(
                {"hour_start": hour_ms, "n_requests": n, "n_learned": n_learned}
                | metrics
            )
            cumulative_factor = self._learn(cumulative_factor, hour_factor)
            n_learned = n_learned + n
        schema = "hour_start long, n_requests long, n_learned long, online_rmse double, served_rmse double"
        return create_small_df(self.spark, report, schema).withColumn(
            "hour_start", timestamp_millis("hour_start")
        )
