"""Customer segmentation by distribution of star ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr

from reelstar.operators.joins import choose_partition_count
from reelstar.schema import RATING_VALUES
from reelstar.scratch import checkpoint_with_count

MAX_ITERATIONS = 50
TOLERANCE = 1e-3


def cluster_customers_by_ratings(
    facts: DataFrame, k: int = 5, min_ratings: int = 20, seed: int = 0
) -> DataFrame:
    """Assign a 1-based `segment` to each customer with enough ratings, using k-means on their rating distribution."""
    proportions = array(
        *(
            expr(f"count_if(rating_value = {rating}) / count(*)")
            for rating in RATING_VALUES
        )
    )
    customers = facts.groupBy("customer_id").agg(
        count("*").alias("total_ratings"), proportions.alias("shares")
    )
    eligible, num_eligible = checkpoint_with_count(
        customers.where(col("total_ratings") >= min_ratings)
    )
    if num_eligible == 0:
        return eligible.selectExpr("customer_id", "total_ratings", "1 AS segment")

    num_partitions = choose_partition_count(facts.sparkSession, num_eligible)
    features = eligible.coalesce(num_partitions).withColumn(
        "features", array_to_vector("shares")
    )
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(features)
    return model.transform(features).selectExpr(
        "customer_id", "total_ratings", "prediction + 1 AS segment"
    )
