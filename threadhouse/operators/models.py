"""Models learned from the archive with Spark ML.

* ``post_score_model``: will a post reach a score of 10? Logistic regression
  on the community's smoothed training positive rate (target encoding, one
  aggregated row per community) and one-hot UTC hour, weekday and title
  length. Training runs distributed (gradient aggregation over partitions).
* ``topic_clusters``: communities clustered by the vocabulary of their posts
  and comments. Terms are counted per (community, term) with a partial
  aggregation, weighted by TF-IDF, hashed into a fixed-width sparse vector
  per community and clustered with k-means.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import char_length, hour_of_day, is_kept_author, weekday
from ..session import ensure_checkpoint_dir
from .quality import latest_versions
from ..workers import ship_by_value

SCORE_THRESHOLD = 10
SPLIT_EPOCH = 1546300800  # 2019-01-01T00:00:00Z: train before, score from here on
END_EPOCH = 1577836800  # 2020-01-01T00:00:00Z
# Title-length bucket edges in code points (a log-like scale).
LENGTH_EDGES = (0, 10, 20, 40, 60, 80, 120, 160, 200, 256, 300)


def score_examples(posts: DataFrame) -> DataFrame:
    """One example per post: the latest of its versions that have an author, time, score and community."""
    rows = latest_versions(posts.where(
        is_kept_author("author") & F.col("created_utc").isNotNull() & F.col("score").isNotNull()
        & F.col("subreddit_id").isNotNull()
    ))
    length = F.coalesce(char_length("title"), F.lit(0))
    bucket = F.lit(0)
    for i, edge in enumerate(LENGTH_EDGES[1:], start=1):
        bucket = F.when(length >= F.lit(edge), F.lit(i)).otherwise(bucket)
    return rows.select(
        F.col("name").alias("submission_id"),
        "created_utc",
        "subreddit_id",
        hour_of_day("created_utc").cast("double").alias("hour"),
        weekday("created_utc").cast("double").alias("weekday"),
        bucket.cast("double").alias("length_bucket"),
        F.log1p(length.cast("double")).alias("log_length"),
        (F.col("score") >= F.lit(SCORE_THRESHOLD)).cast("double").alias("label"),
    )


def community_rates(train: DataFrame, prior: float, weight: float) -> DataFrame:
    """Smoothed training positive rate per community, as log-odds."""
    rate = (F.sum("label") + F.lit(weight * prior)) / (F.count(F.lit(1)) + F.lit(weight))
    return train.groupBy("subreddit_id").agg(rate.alias("rate"))


def post_score_model(posts: DataFrame, reg: float = 0.5, smoothing: float = 2.0) -> DataFrame:
    """Probability of reaching the score threshold for every 2019 post.

    Trained on posts created before 2019. The community enters as the
    log-odds of its smoothed training positive rate (communities unseen in
    training take the overall rate); hour, weekday and title length enter as
    one-hot terms whose weights the L2 penalty keeps small unless the data
    supports them.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    examples = score_examples(posts).checkpoint(eager=True)
    train = examples.where(F.col("created_utc") < F.lit(SPLIT_EPOCH))
    test = examples.where((F.col("created_utc") >= F.lit(SPLIT_EPOCH)) & (F.col("created_utc") < F.lit(END_EPOCH)))
    prior = train.agg(F.avg("label")).first()[0]
    if prior is None or prior <= 0.0 or prior >= 1.0:
        # Without both classes in training the best estimate is the observed rate.
        constant = float(prior) if prior is not None else 0.0
        return test.select("submission_id", F.lit(constant).alias("probability"))
    rates = community_rates(train, prior, smoothing)

    def encode(df: DataFrame) -> DataFrame:
        rate = F.coalesce(F.col("rate"), F.lit(prior))
        return df.join(rates, on="subreddit_id", how="left").withColumn(
            "community_logit", F.log(rate / (F.lit(1.0) - rate)))

    stages = [
        OneHotEncoder(
            inputCols=["hour", "weekday", "length_bucket"],
            outputCols=["hour_vec", "weekday_vec", "length_vec"],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["community_logit", "hour_vec", "weekday_vec", "length_vec", "log_length"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(encode(train))
    scored = model.transform(encode(test))
    return scored.select("submission_id", vector_to_array("probability")[1].alias("probability"))


_TOKEN = r"[^\p{L}\p{N}]+"


def community_terms(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Term counts per (community, term) over post titles and comment bodies."""
    texts = posts.select("subreddit_id", F.col("title").alias("text")).unionByName(
        comments.select("subreddit_id", F.col("body").alias("text"))
    ).where(F.col("subreddit_id").isNotNull() & F.col("text").isNotNull())
    words = texts.select("subreddit_id", F.explode(F.split(F.lower(F.col("text")), _TOKEN)).alias("term"))
    words = words.where(F.col("term") != "")
    return words.groupBy("subreddit_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def topic_clusters(posts: DataFrame, comments: DataFrame, k: int = 20, num_features: int = 1 << 16,
                   seed: int = 7) -> DataFrame:
    """Cluster id per community from TF-IDF vectors of its vocabulary.

    Every community gets one cluster, also one without any word (a zero vector).
    ``k`` is the same at every size; fewer communities than that get fewer clusters.
    """
    terms = community_terms(posts, comments).persist()
    communities = posts.select("subreddit_id").unionByName(comments.select("subreddit_id")).where(
        F.col("subreddit_id").isNotNull()).distinct()
    n_docs = communities.count()
    if n_docs <= 1:
        return communities.select("subreddit_id", F.lit(0).alias("cluster"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = terms.join(df, on="term").select(
        "subreddit_id",
        F.pmod(F.xxhash64("term"), F.lit(num_features)).cast("int").alias("ix"),
        (F.log1p(F.col("tf").cast("double")) * F.log(F.lit(float(n_docs + 2)) / (F.col("df") + F.lit(1.0)))).alias("w"),
    )
    # A community's vector has at most num_features entries, however much it writes.
    cells = weighted.groupBy("subreddit_id", "ix").agg(F.sum("w").alias("w"))
    per_doc = cells.groupBy("subreddit_id").agg(F.sort_array(F.collect_list(F.struct("ix", "w"))).alias("cells"))

    def to_vector(cells_list):
        return SparseVector(num_features, [c["ix"] for c in cells_list or ()], [c["w"] for c in cells_list or ()])

    vec_udf = F.udf(to_vector, VectorUDT())
    docs = communities.join(per_doc, "subreddit_id", "left").select("subreddit_id", vec_udf("cells").alias("raw"))
    docs = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(docs)
    model = KMeans(k=min(k, n_docs), seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(docs)
    out = model.transform(docs).select("subreddit_id", F.col("cluster").cast("int").alias("cluster"))
    terms.unpersist()
    return out


ship_by_value(__name__)
