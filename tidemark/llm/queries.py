"""Ready-to-run jobs over a folder of ``<table>.parquet`` files.

Each takes ``(spark, folder)``, applies one operator to a whole table and
returns compact rows: ids, figures and positions rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import align_tokens, weigh_links
from tidemark.llm.byte_pairs import decode_tokens, encode_texts, read_vocabulary
from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.divergence import audit_sources
from tidemark.llm.embeddings import link_embeddings
from tidemark.llm.language import fit_language_parser, identify_language
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import link_by_ngrams
from tidemark.llm.quality import classify_quality
from tidemark.llm.samples import held_out
from tidemark.llm.secrets import scan_secrets, written
from tidemark.llm.sharding import assign_shards, numbered
from tidemark.llm.toxicity import fit_toxicity_model, score_toxicity
from tidemark.llm.urls import filter_urls

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: score, verdict at 0.7 and toxic spans.

    Labels of two thirds of the documents are learnt from; ``held_out`` marks
    the rest, on which accuracy can be measured.
    """
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out("doc_id", 3, 1))
    scored = score_toxicity(documents, fit_toxicity_model(documents, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def ngram_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard
    similarity of at least 0.85, directly or through others."""
    return link_by_ngrams(table(spark, folder, "documents").select("doc_id", "text"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that
    common passages cover (half at least) and where they are."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or dropped to give every source the same volume, in
    random order."""
    return mix_sources(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard (0 to 15) and a place in it for every document; shards have
    nearly the same number of bytes and keep equal texts together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", "text", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    light = assign_shards(rows, shards=16).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard")
    return (numbered(light, "shard", ["doc_id", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.93 or more to another of the same label, and
    the groups they form; one vector of each group is kept."""
    return link_embeddings(table(spark, folder, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them;
    ``held_out`` marks the rest, on which accuracy can be measured."""
    documents, test = table(spark, folder, "documents"), held_out("doc_id", 4, 2)
    found = identify_language(documents, fit_language_parser(documents.where(~test)))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, a digest of the plain findings and all
    positions, parts of linked credentials included."""
    return scan_secrets(table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.concat("base", "linked")).alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the site, and the source's
    texts in one language are a section of it."""
    return classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"),
                            host=F.col("source"), path=F.col("lang"))


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default that of ``TOKENIZER_DIR``."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and the
    digest of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document: tokens,
    common groups, overlap links and how usual these links are in the corpus."""
    aligned = align_tokens(table(spark, folder, "documents").select("doc_id", "text"),
                           vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_shared", "links",
                                      digest.alias("groups_sha256"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How every source differs from the others of its language, and the words
    that set it apart from the language."""
    return audit_sources(table(spark, folder, "documents"))
