"""Corpus jobs: each takes the session and the folder of input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import content_sort, url_reputation
from strata.llm.alignment import align_vocabularies
from strata.llm.collocations import mine_collocations
from strata.llm.lm_scores import score_texts
from strata.llm.packing import pack_documents
from strata.llm.parity_join import near_duplicates
from strata.llm.passages import remove_repeats
from strata.llm.pieces import encode_documents
from strata.llm.posting_lists import search_neighbours
from strata.llm.quality import NeighbourVotes, fit_quality, held_out, score_quality
from strata.llm.subwords import tokenizer_file
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.url_reputation import ALLOW, BLOCK, Rule
from strata.sources.store import checkpoint_root

URL_RULES = (
    Rule("com/", ALLOW),
    Rule("example.com/en/", BLOCK),
    Rule("www.example.com/en/", ALLOW),
    Rule("net/es/", BLOCK),
    Rule("net/fr/", BLOCK),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every crawled page's url. A page's path ends in the
    number of the document taken from it, whose quality label is the page's
    outcome."""
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    document = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    outcomes = (
        pages.select(F.col("page_id").alias("id"), F.when(document != "", document).cast("long").alias("doc_id"))
        .join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
        .select("id", "good")
    )
    return url_reputation.judge_urls(pages, outcomes, URL_RULES).withColumnRenamed("id", "page_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of
    copies."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return content_sort.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as a token-id dataset in the shared folder for
    intermediate tables, and reports every document's place, size and checksum
    as read back."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences of 2048 ids."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return search_neighbours(table(spark, folder, "embeddings"), query_every=20)


LEAST_QUALITY = 0.3


def quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourVotes | None:
    """Learns quality from labelled ``docs``. A fifth of the labels is held
    out, to measure accuracy on."""
    known = labels.where(~held_out(F.col("doc_id"), 5, 0)).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), known)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document's quality by votes of labelled neighbours."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    scores = score_quality(docs, quality_model(table(spark, folder, "documents"), table(spark, folder, "labels")))
    predicted = F.when(F.col("score") >= LEAST_QUALITY, 1).otherwise(0)
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 5, 0).alias("held_out"), "score", predicted.alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share at least four fifths of their shingles."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones contain."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is by a language model, next to plain
    word frequencies. A fifth of the documents is held out of the training."""
    held = held_out(F.col("doc_id"), 5, 1)
    docs = table(spark, folder, "documents").select("doc_id", "text", held.alias("held_out"))
    scores = score_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=49407)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words most belong together."""
    return mine_collocations(table(spark, folder, "documents"), least=100, top=2000)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies cut every document, and how common the pairs of
    tokens are that share its bytes."""
    return align_vocabularies(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("piece_bpe_32k.model"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document into pieces and checks that decoding gives it
    back."""
    return encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
