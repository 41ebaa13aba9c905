"""k-means on a few standardised features, with restarts that do not rescan the input."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    var_pop,
)

from tillhouse.functions.numbers import null_to_zero
from tillhouse.session import run_concurrently
from tillhouse.storage import materialize

# Grid cells per standard deviation, from coarse to fine. None gives each distinct point its own cell.
GRID_RESOLUTIONS = (8, 128, None)
# A grid is fine enough if its within-cell sum of squares is at most this fraction of the k-means cost.
MAX_WITHIN_CELL_VARIANCE = 0.02
KMEANS_RESTARTS = 6


def standardise_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1; a constant feature becomes 0."""
    moments = df.agg(*[array(avg(name), stddev_pop(name)) for name in features]).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(features, moments, strict=True)
        }
    )


def fit_centroids(
    points_df: DataFrame, features: Sequence[str], clusters: int
) -> list[list[float]]:
    """Return ``clusters`` centroids from the best k-means restart; fewer only if there are fewer distinct points.

    Points are first aggregated into the cells of a fine grid, each with a mean and a weight. Every
    iteration of every restart then reads those cells, whose number barely grows with the input size.
    """
    for resolution in GRID_RESOLUTIONS:
        cells = materialize(_aggregate_grid_cells(points_df, features, resolution))
        cell_count, within_cell_cost = cells.agg(
            count("*"), null_to_zero(F.sum("spread"))
        ).first()
        if cell_count <= clusters:
            centroids = [cell["centre"] for cell in cells.head(clusters)]
            cost = 0.0
        else:
            models = run_concurrently(
                cells.sparkSession,
                *[
                    partial(_run, cells, clusters, seed)
                    for seed in range(KMEANS_RESTARTS)
                ]
            )
            best = min(models, key=lambda model: model.summary.trainingCost)
            centroids = [centroid.tolist() for centroid in best.clusterCenters()]
            cost = best.summary.trainingCost
        if within_cell_cost <= MAX_WITHIN_CELL_VARIANCE * cost:
            break
    return centroids


def nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centroid nearest to each row."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = [
            col(name) - value for name, value in zip(features, centroid, strict=True)
        ]
        return reduce(add, [diff * diff for diff in diffs])

    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int")


def _aggregate_grid_cells(
    points_df: DataFrame, features: Sequence[str], resolution: int | None
) -> DataFrame:
    cell_key = [
        floor(col(name) * resolution) if resolution else col(name) for name in features
    ]
    cells_df = points_df.groupBy(*cell_key).agg(
        array(*[avg(name) for name in features]).alias("centre"),
        count("*").alias("weight"),
        (reduce(add, [var_pop(name) for name in features]) * count("*")).alias(
            "spread"
        ),
    )
    return cells_df.select("centre", "weight", "spread")


def _run(cells: DataFrame, clusters: int, seed: int) -> KMeansModel:
    vectors_df = cells.select(array_to_vector("centre").alias("features"), "weight")
    return KMeans(k=clusters, seed=seed, weightCol="weight", maxIter=50, tol=0.01).fit(
        vectors_df
    )
