"""Cluster items by language coverage."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.labels import label_languages
from lacuna.operators.sets import count_patterns
from lacuna.sources.tables import read_terms
from lacuna.workspace import materialize


def language_coverage_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 8,
    iterations: int = 10,
    seed: int = 0
) -> DataFrame:
    """Cluster labelled items by their sets of label languages using k-means.

    The model is fitted on the distinct sets, weighted by item count, which has the same optimum as
    fitting it on the individual items.
    """
    items = materialize(label_languages(read_terms(spark, data_dir)))
    pattern_counts = materialize(count_patterns(items))
    if pattern_counts.isEmpty():
        clustered = items.withColumn("cluster", F.lit(0))
    else:
        vectorizer = CountVectorizer(
            inputCol="pattern", outputCol="features", binary=True
        )
        k_means = KMeans(
            k=clusters,
            maxIter=iterations,
            seed=seed,
            weightCol="entities",
            predictionCol="cluster",
        )
        clustered = (
            Pipeline(stages=[vectorizer, k_means]).fit(pattern_counts).transform(items)
        )
    return clustered.select("entity", F.size("pattern").alias("n_languages"), "cluster")
