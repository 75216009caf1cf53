"""From raw documents to balanced training shards.

Five stages, each over all that the one before kept: toxic documents go, one
document of each group of near copies stays, documents with benchmark items go,
sources are mixed to equal weights, and the rest is packed into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import remove_leaked
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import link_by_ngrams
from tidemark.llm.queries import table
from tidemark.llm.runs import small_enough
from tidemark.llm.sharding import assign_shards
from tidemark.llm.toxicity import drop_toxic, fit_toxicity_model
from tidemark.session import cut_lineage


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic passage."""
    return drop_toxic(docs, fit_toxicity_model(docs, table(spark, sf_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies (five-word
    shingles, Jaccard similarity 0.8).  Repeated rows of it go as well; rows
    without an id cannot be grouped and stay."""
    groups = link_by_ngrams(docs, words=5, percent=80)
    kept = small_enough(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")))
    single = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return remove_leaked(docs, table(spark, sf_dir, "benchmark"))


def mix_to_equal_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or dropped so that every source has the same volume."""
    return mix_sources(docs)


def pack_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard, 0 to 15, that each belongs to."""
    return assign_shards(docs, shards=16)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_equal_sources),
    ("sharding", pack_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's rows are
    written to the shared checkpoint folder and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
