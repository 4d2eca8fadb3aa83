"""Readers for a corpus stored as a directory of Parquet tables, and the settings used to prepare it for training.

| Table | Columns |
| --- | --- |
| `documents` | doc_id, text, lang, source |
| `labels` | doc_id, quality, toxic: 0 or 1, for a subset of the documents |
| `benchmark` | item_id, text: the evaluation set |
| `pages` | page_id, url, html |
| `embeddings` | vec_id, embedding |
| `conversations` | conv_id, turn, role, text |
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
)

from reviewmill.llm.expressions import WORD_PATTERN, text_or_empty
from reviewmill.llm.filter_audit import Filter, DuplicateFilter
from reviewmill.llm.mixing import MixConfig
from reviewmill.session import repartition_if_small

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)

_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read one table of the corpus in `corpus_dir`."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read all documents, repartitioning if needed to use all cores."""
    return repartition_if_small(read_table(spark, corpus_dir, "documents"))


def held_out() -> Column:
    """Flag the rows whose labels are held out from all training for evaluation: a fifth of the ids, plus null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(True)).alias(
        "held_out"
    )


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out set."""
    return read_table(spark, corpus_dir, "labels").filter(~held_out())


def heuristic_filters() -> dict[str, Filter]:
    """Return the rejection rules: A few words, B few distinct words, C excess uppercase, D markup, E duplicate text."""
    text = text_or_empty("text")
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return {
        "A": size(words) < 200,
        "B": 100 * size(array_distinct(words)).cast("long")
        < 50 * size(words).cast("long"),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 2 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter("text"),
    }
