"""Cluster precincts by voter composition.

The set of party codes is unbounded, so profiles are stored in long format or as sparse vectors
rather than pivoted to one column per code.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rollbook.core.joins import with_group_totals
from rollbook.core.ordering import add_row_numbers
from rollbook.core.scratch import materialize
from rollbook.functions.columns import all_of
from rollbook.functions.voters import generation, has_phone
from rollbook.schema import LOCATION_KEY

# Squared distances below this are floating-point error from averaging identical profiles.
_DISTANCE_EPSILON = 1e-24


def build_precinct_profiles(snapshot: DataFrame) -> DataFrame:
    """Return one row per precinct and observed `trait`, with total `voters` and the trait's `share`.

    A trait is a generation, a party, or having a phone.
    """

    def build_trait(name: str) -> Column:
        return struct(lit(name).alias("kind"), col(name).cast("string").alias("value"))

    traits = array(
        build_trait("generation"),
        build_trait("party_cd"),
        when(col("phone"), build_trait("phone")),
    )
    trait_counts = materialize(
        snapshot.dropna(subset="county_id")
        .withColumns({"generation": generation(), "phone": has_phone()})
        .groupBy(*LOCATION_KEY, "generation", "party_cd", "phone")
        .count()
        .withColumn("trait", explode(array_compact(traits)))
        .groupBy(*LOCATION_KEY, "trait")
        .agg(F.sum("count").alias("count"))
    )
    voter_count = F.sum(when(col("trait.kind") == "generation", col("count")))
    share = (col("count") / col("voters")).alias("share")
    counts_with_totals = with_group_totals(
        trait_counts, LOCATION_KEY, voters=voter_count
    )
    return counts_with_totals.select(*LOCATION_KEY, "voters", "trait", share)


def segment_precincts(
    snapshot: DataFrame, num_segments: int = 4, starts: int = 3
) -> DataFrame:
    """Assign each precinct a k-means `segment` and its squared `distance` to the centroid.

    Keeps the lowest-cost model from `starts` initializations. No segment is left empty if there
    are enough distinct profiles.
    """
    profiles = materialize(build_precinct_profiles(snapshot))
    assignments = profiles.select(*LOCATION_KEY, lit(0).alias("segment"))
    if not profiles.isEmpty():
        vectors = _build_sparse_vectors(profiles)
        models = [
            KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(vectors)
            for seed in range(starts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = materialize(best_model.transform(vectors).drop("features"))
        cluster_sizes = best_model.summary.clusterSizes
        for empty_segment in (
            segment for segment in range(num_segments) if cluster_sizes[segment] == 0
        ):
            assignments = _fill_empty_segment(profiles, assignments, empty_segment)
    return _compute_centroid_distances(profiles, assignments)


def _build_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Build each precinct's sparse `features` by writing a struct and reading it as `VectorUDT`."""
    trait_index = materialize(
        add_row_numbers(profiles.select("trait").distinct(), [], ["trait"])
    )
    entry = struct((col("position") - 1).cast("int").alias("index"), "share")
    entries = sort_array(collect_list(entry))
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        F.max("group_size").cast("int").alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    features_df = (
        profiles.join(trait_index, "trait")
        .groupBy(*LOCATION_KEY)
        .agg(vector_struct.alias("features"))
    )
    vector_schema = StructType(features_df.schema.fields[:-1]).add(
        "features", VectorUDT()
    )
    return materialize(features_df, schema=vector_schema)


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each precinct's `voters`, `segment` and squared `distance` to the centroid."""
    shares = materialize(profiles.join(assignments, list(LOCATION_KEY)))
    mean = col("mean")
    centroids = materialize(
        shares.groupBy("segment", "trait")
        .agg(F.sum("share").alias("sum"))
        .join(assignments.groupBy("segment").count(), "segment")
        .select("segment", "trait", (col("sum") / col("count")).alias("mean"))
    )
    centroids = with_group_totals(
        centroids, ["segment"], traits=count("*"), square=F.sum(mean**2)
    )
    # Traits absent from a precinct have no rows. They add the rest of the centroid's squared norm.
    absent_traits_term = when(
        count("*") < F.max("traits"), F.max("square") - F.sum(mean**2)
    )
    distance = F.sum((col("share") - mean) ** 2) + greatest(
        absent_traits_term, lit(0.0)
    )
    return (
        shares.join(centroids, ["segment", "trait"])
        .groupBy(*LOCATION_KEY, "voters", "segment")
        .agg(distance.alias("distance"))
    )


def _fill_empty_segment(
    profiles: DataFrame, assignments: DataFrame, segment: int
) -> DataFrame:
    """Reassign the precinct farthest from its centroid to a segment that k-means left empty."""
    candidates = _compute_centroid_distances(profiles, assignments).where(
        col("distance") > _DISTANCE_EPSILON
    )
    farthest = (
        candidates.orderBy(desc("distance"), *LOCATION_KEY)
        .select(*LOCATION_KEY)
        .first()
    )
    if farthest is None:
        return assignments
    is_farthest = all_of(col(name) == farthest[name] for name in LOCATION_KEY)
    return assignments.withColumn(
        "segment", when(is_farthest, segment).otherwise(col("segment"))
    )
