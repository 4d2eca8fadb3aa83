"""Reports that run each operator over the whole corpus in a folder and return its full results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from reviewmill.llm import corpus
from reviewmill.llm.corpus import held_out, read_documents, read_table, training_labels
from reviewmill.llm.decontamination import find_contamination
from reviewmill.llm.exact_dedup import find_exact_duplicates
from reviewmill.llm.filter_audit import audit_filters
from reviewmill.llm.language import fit_languages
from reviewmill.llm.list_digests import hash_sorted_values
from reviewmill.llm.mixing import Mix, MixConfig
from reviewmill.llm.near_dedup import find_near_duplicates
from reviewmill.llm.personal_data import find_personal_data
from reviewmill.llm.personal_data_rules import DETECTORS
from reviewmill.llm.prefix_trie import build_trie
from reviewmill.llm.quality import fit_quality, text_statistics
from reviewmill.llm.token_counts import count_tokens, load_vocabulary
from reviewmill.llm.toxicity import fit_toxicity
from reviewmill.llm.vector_search import search
from reviewmill.llm.warc import read_archives, write_archives
from reviewmill.session import checkpoint, repartition_if_small


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report exact duplicates: the document retained for each text and the size of its duplicate group."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in the new directory `archive_dir`, then read back the record metadata."""
    output_dir = write_archives(
        repartition_if_small(read_table(spark, corpus_dir, "pages")), archive_dir
    )
    records = read_archives(spark, output_dir, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = fit_languages(
        read_table(spark, corpus_dir, "documents").filter(~held_out())
    )
    predictions = read_documents(spark, corpus_dir).select(
        "doc_id", held_out(), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def word_piece_counts(
    spark: SparkSession, corpus_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using the vocabulary at `vocabulary_path`."""
    return count_tokens(
        read_documents(spark, corpus_dir), load_vocabulary(vocabulary_path)
    )


def source_mix(
    spark: SparkSession, corpus_dir: str, config: MixConfig = corpus.DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    return Mix(read_documents(spark, corpus_dir), config).shares()


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a digest of the high-confidence spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.certain),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicates(read_documents(spark, corpus_dir))


def _with_prediction(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic with a model fitted on the training split."""
    docs = read_documents(spark, corpus_dir)
    return _with_prediction(
        docs,
        fit_toxicity(docs, training_labels(spark, corpus_dir)).score("text"),
        corpus.TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality with a model fitted on the training split."""
    doc_stats = checkpoint(
        read_documents(spark, corpus_dir).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
    )
    examples = doc_stats.join(
        training_labels(spark, corpus_dir).select("doc_id", "quality").distinct(),
        "doc_id",
    )
    model = fit_quality(examples, "statistics")
    return _with_prediction(
        doc_stats, model.score_statistics("statistics"), corpus.QUALITY_THRESHOLD
    )


def contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    matches = find_contamination(
        read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the documents (total, good and toxic) that each heuristic filter removes, per source and filter order."""
    labels = read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(
        read_documents(spark, corpus_dir),
        corpus.heuristic_filters(),
        labels,
        separator="",
    )


def nearest_vectors(
    spark: SparkSession, corpus_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return search(
        repartition_if_small(embeddings),
        embeddings.filter(col("vec_id") % query_every == 0),
        k,
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the ids of the conversations that end at it."""
    trie = build_trie(turns, conversations)
    nodes_with_digests = trie.nodes.join(
        hash_sorted_values(trie.endings, "node", "conv_id"), "node", "left"
    )
    endings_digest = coalesce("sha256", sha2(lit(""), 256))
    return nodes_with_digests.withColumn("ends_sha256", endings_digest).drop(
        "node", "parent", "tokens", "sha256"
    )
