"""Predict whether an idle signal is premature, meaning that real traffic resumes shortly after it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import HOUR, SECOND
from lullwatch.functions.payloads import is_heartbeat
from lullwatch.operators.messages import filter_idle_panes
from lullwatch.operators.panes import (
    DEFAULT_DELAY_SECONDS,
    aggregate_panes,
    tally_arrivals,
    with_delay,
)
from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS
from lullwatch.operators.timeline import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from lullwatch.session import materialize

HORIZON_US = 15 * SECOND


def idle_examples(
    messages: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Build one example per idle pane, with ``features`` as of its close and a label for whether traffic ``resumed``."""
    arrivals = tally_arrivals(
        messages, SUBSCRIPTION_KEYS, reals=F.count_if(~is_heartbeat(F.col("payload")))
    )
    has_real = F.col("reals") > 0
    real_arrival_us = F.when(has_real, F.col("arrival_us"))
    panes = aggregate_panes(
        with_delay(arrivals, delay_seconds),
        SUBSCRIPTION_KEYS,
        first_real_us=F.min(real_arrival_us),
        last_real_us=F.max(real_arrival_us),
        reals=F.sum("reals"),
    )
    history = with_running_aggregates(
        materialize(panes),
        SUBSCRIPTION_KEYS,
        "pane_open_us",
        earlier_reals=sum_before("reals"),
        earlier_busy=sum_before(has_real.cast("long")),
        previous_busy_number=max_before(F.when(has_real, F.col("pane_number"))),
        previous_real_us=max_before("last_real_us"),
        previous_close_us=max_before("pane_close_us"),
        next_real_us=min_after("first_real_us"),
    )
    resumed = F.coalesce(
        F.col("next_real_us") < F.col("pane_close_us") + HORIZON_US, F.lit(False)
    )
    return filter_idle_panes(history).select(
        "subscription_id",
        "pane_close_us",
        resumed.alias("resumed"),
        _vector(_features()).alias("features"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression.

    One all-zero example per class is added as a prior, so that an empty or single-class
    training set still produces a usable model.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        _vector([F.lit(0.0) for _ in _features()]).alias("features"),
    )
    labelled = examples.select(
        F.col("resumed").cast("double").alias("label"), "features"
    )
    return LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
        labelled.unionByName(prior)
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace each example's ``features`` with the predicted ``probability`` that traffic resumes."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(examples).select(
        *examples.drop("features").columns, probability
    )


def _features() -> list[Column]:
    pane_number = F.col("pane_number")
    busy_pane_count = F.col("earlier_busy")
    return [
        F.col("reals").alias("lone_message_is_real"),
        _log_seconds(
            F.col("pane_close_us") - F.coalesce("last_real_us", "previous_real_us")
        ).alias("quiet_time"),
        _log_seconds(F.col("pane_open_us") - F.col("previous_close_us")).alias(
            "wait_for_pane"
        ),
        F.log1p(pane_number - F.zeroifnull("previous_busy_number")).alias(
            "quiet_panes"
        ),
        F.log((busy_pane_count + 1) / (pane_number - busy_pane_count)).alias(
            "odds_of_a_busy_pane"
        ),
        F.log((F.col("earlier_reals") + 1) / (busy_pane_count + 1)).alias(
            "size_of_a_busy_pane"
        ),
        F.log(pane_number).alias("length_of_history"),
    ]


def _log_seconds(duration_us: Column) -> Column:
    """Return ``log1p`` of the duration in seconds, capped at one hour. Null (no earlier event) maps to the cap."""
    return F.log1p(F.least(duration_us, F.lit(HOUR)) / SECOND)


def _vector(values: list[Column]) -> Column:
    return array_to_vector(F.array(*values).cast("array<double>"))
