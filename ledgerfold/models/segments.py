"""Cluster bidders into behavioural segments with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from ledgerfold.auctions.resolve import RECORDED, TOOK_LEAD
from ledgerfold.jobs.bidding import resolve_inputs
from ledgerfold.operators.frames import literal_rows, summarize
from ledgerfold.session import run_in_parallel
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.store import Store

_FEATURE_EXPRS = {
    "log_bids": "ln(bid_count)",
    "log_auctions": "ln(auction_count)",
    "lead_share": "lead_share",
    "invalid_share": "invalid_share",
}
_CENTROID_COLUMNS = {"segment": "int", **dict.fromkeys(_FEATURE_EXPRS, "double")}
_SCALING_COLUMNS = {"axis": "string", "mean": "double", "deviation": "double"}


def bidder_profiles(resolved_bids: DataFrame) -> DataFrame:
    """Return each bidder's bid count, auction count, and shares of leading and invalid bids."""
    return summarize(
        resolved_bids.where(RECORDED),
        ["bidder_id"],
        bid_count="count(*)",
        auction_count="count(DISTINCT auction_id)",
        lead_share=f"count_if({TOOK_LEAD}) / count(*)",
        invalid_share="count_if(outcome = 'invalid') / count(*)",
    )


def _compute_scaling_stats(profiles: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each feature's mean and standard deviation. Constant features have a standard deviation of 0."""
    stat_exprs = {
        name: f"struct(avg({expr}), IF(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
        for name, expr in _FEATURE_EXPRS.items()
    }
    return summarize(profiles, [], **stat_exprs).first().asDict()


def segment_bidders(inputs: Inputs, store: Store, segments: int = 5) -> None:
    """Publish each active bidder's segment, the standardized cluster centroids and the scaling statistics."""
    profiles = materialize(bidder_profiles(resolve_inputs(inputs)))
    scaling_stats = _compute_scaling_stats(profiles)
    scaled_features = (
        (F.expr(_FEATURE_EXPRS[name]) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling_stats.items()
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    if any(stddev for _, stddev in scaling_stats.values()):
        model = KMeans(
            k=segments, predictionCol="segment", maxIter=60, tol=0.01, seed=0
        ).fit(features_df)
        segmented_df, centroids = model.transform(features_df), [
            centroid.tolist() for centroid in model.clusterCenters()
        ]
    else:
        segmented_df, centroids = features_df.withColumn("segment", lit(0)), [
            [0.0] * len(_FEATURE_EXPRS)
        ]

    centroid_rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    scaling_rows = [(feature, *stats) for feature, stats in scaling_stats.items()]
    tables = {
        "bidder_segments": segmented_df.drop("features"),
        "segment_centres": literal_rows(inputs.spark, _CENTROID_COLUMNS, centroid_rows),
        "segment_scaling": literal_rows(inputs.spark, _SCALING_COLUMNS, scaling_rows),
    }
    with store.publish() as draft:
        run_in_parallel(
            inputs.spark,
            *(partial(draft.replace, name, df) for name, df in tables.items()),
        )
