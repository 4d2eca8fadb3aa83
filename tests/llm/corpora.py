"""Small synthetic corpora and assertion helpers for the tests."""

import random
import shutil
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reviewmill.llm.corpus import held_out, read_table
from tests.support import assert_same_rows, make_df

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    *"id key digest keep_id kept owner slot record row others node label component size words position".split(),
    *"document fingerprint score language passage draw rate copies target spans candidates payload toxic".split(),
    *"part mask first_id removed vector number query depth band top high low tokens ancestors parent".split(),
    "with.dot",
    "with space",
    "with`backtick",
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "?!", "é", "\x00", "😀 a b c", "İstanbul ǅ ẞ")


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po de vu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with extra columns to expose column name collisions."""
    return with_clashing_columns(make_df(spark, schema, rows)).repartition(3)


def with_held_out_labels_flipped(
    spark: SparkSession, corpus_dir: str, output_dir: Path
) -> str:
    """Copy a corpus with every held-out label inverted and return the path of the copy."""
    shutil.copy(Path(corpus_dir, "documents.parquet"), output_dir)
    flipped_labels = {
        label: when(held_out(), 1 - col(label)).otherwise(col(label))
        for label in ("quality", "toxic")
    }
    read_table(spark, corpus_dir, "labels").withColumns(flipped_labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def assert_rows_kept(
    actual_df: DataFrame, docs_df: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that `actual_df` keeps the schema of `docs_df` and only the rows whose leading values match `expected`."""
    assert actual_df.dtypes == docs_df.dtypes
    assert_same_rows(
        actual_df, [(*row, *docs_df.columns[len(row) :]) for row in expected]
    )


def assert_matches_corpus_sql(actual_df: DataFrame, corpus_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for path in Path(corpus_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        spark_types = [
            str(dtype).lower().replace("varchar", "string").replace("integer", "int")
            for dtype in result.types
        ]
        assert actual_df.dtypes == list(zip(result.columns, spark_types))
        assert_same_rows(actual_df, result.fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
