"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that the stage before it kept. ``run`` saves every
stage as Parquet and reads it again, so a lost executor never costs more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm import encoding, languages, line_templates, mixing, near_text
from threadhouse.llm.columns import in_few_parts, read_documents, saved, small_batches
from threadhouse.session import new_run_dir

#: Whole documents that make up a partition of their own.
PART_DOCUMENTS = 5_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those between languages."""
    small_batches(spark)
    model = languages.train_languages(docs, ~languages.held_out_rows())
    predicted = languages.predict_languages(docs, model)
    return predicted.where((F.col("lang_pred") != languages.UNKNOWN) & ~F.col("ambiguous")).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return in_few_parts(cleaned.select(*docs.columns), docs.count(), PART_DOCUMENTS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the least id of each group of near-duplicates; documents without an id stay."""
    small_batches(spark)
    groups = saved(near_text.link_documents(docs), "groups", docs.count())
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = groups.where(stays).groupBy("doc_id").agg(F.count("*").alias("rows"))
    # Most documents are neither dropped nor repeated; their texts need no shuffle.
    touched = groups.where(~stays).select("doc_id").unionByName(kept.where("rows > 1").select("doc_id"))
    kept = kept.select(F.col("doc_id").alias("_kept"), F.col("rows").alias("_rows"))
    joined = near_text.possibly_among(docs, touched).join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")))
    repeated = joined.where("_rows > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return near_text.possibly_among(docs, touched, others=True).unionByName(
        joined.where("_rows = 1").select(*docs.columns)).unionByName(repeated)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and lay all out in mixed blocks."""
    return mixing.in_block_order(mixing.mix_sources(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    small_batches(spark)
    coded = encoding.encode_documents(docs, encoding.read_tokenizer())
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_documents(spark, sf_dir), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
