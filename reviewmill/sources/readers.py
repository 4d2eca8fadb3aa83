"""Readers for the file formats used by dumps, feeds and exports. A malformed record fails the read.

Additional `options`, such as file filters, are passed through to the Spark reader.
"""

import codecs
import logging
import re
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    from_csv,
    from_json,
    inline,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from reviewmill.functions.fields import format_double_as_integer, unescape_path
from reviewmill.session import estimate_size_bytes, create_small_dataframe
from reviewmill.sources import paths
from reviewmill.sources.csv_ranges import file_key, is_compressed, split_records

logger = logging.getLogger(__name__)

JSON_LINES_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
    "mode": "FAILFAST",
}
# Documents written by Spark's text writer are named part-*.txt.
JSON_DOCUMENT_OPTIONS = {
    **JSON_LINES_OPTIONS,
    "multiLine": "true",
    "pathGlobFilter": "{*.json,part-*.txt}",
}
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CSV_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_CSV_BYTES_PER_TASK = 32 * 1024 * 1024
_MAX_HEADER_BYTES = 64 * 1024


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Raise `SchemaError` listing any declared columns that are missing from `actual` or have the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in declared
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{what}: {'; '.join(mismatches)}")


def check_parquet_schema(
    spark: SparkSession, path: str, declared: StructType, what: str
) -> None:
    """Validate a Parquet footer schema against `declared`. Timestamps are treated as UTC regardless of annotation."""
    actual_fields = [
        (
            StructField(field.name, TimestampNTZType())
            if isinstance(field.dataType, TimestampType)
            else field
        )
        for field in spark.read.parquet(path).schema
    ]
    check_schema(StructType(actual_fields), declared, what)


def select_declared_columns(
    rows: DataFrame, schema: StructType, what: str
) -> DataFrame:
    """Validate `rows` against `schema` and select the declared columns in schema order."""
    check_schema(rows.schema, schema, what)
    return rows.selectExpr(*schema.names)


def read_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a table or view in the session catalog."""
    return select_declared_columns(spark.table(name), schema, name)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the declared columns of a Parquet file or folder."""
    return spark.read.schema(schema).options(**options).parquet(path)


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all `*.parquet` files under `root`, merging schemas. Columns missing from a file are null."""
    return spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
    ).parquet(root)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read all `*.json` shards under `path` as JSON Lines. Other files are ignored."""
    return spark.read.schema(schema).options(**JSON_LINES_OPTIONS, **options).json(path)


def read_json_documents(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read all `*.json` files under `path` as multiline JSON, each holding an array of records or a single record."""
    return (
        spark.read.schema(schema).options(**JSON_DOCUMENT_OPTIONS, **options).json(path)
    )


def read_day_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    first: date = date.min,
    last: date = date.max,
    **options: str,
) -> DataFrame:
    """Read JSON documents from the `root/<YYYY-MM-DD>` folders in a date range, adding the date as `fetch_date`.

    Folders outside the inclusive range are never listed or opened, and a date with no folder yields no rows.
    Hive-style partition folders, `<anything>=<YYYY-MM-DD>`, are also supported.
    """
    if not paths.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    matches = (
        (folder, re.search(f"[/=]({_DATE_PATTERN})$", folder))
        for folder in paths.glob_paths(spark, f"{root}/*")
    )
    folders = [
        folder
        for folder, match in matches
        if match and first.isoformat() <= match[1] <= last.isoformat()
    ]
    if not folders:
        return create_small_dataframe(spark, [], schema).withColumn(
            "fetch_date", lit(None).cast("date")
        )
    fetch_date = regexp_extract(
        "_metadata.file_path", f".*[/=]({_DATE_PATTERN})/", 1
    ).cast("date")
    return read_json_documents(spark, folders, schema, **options).withColumn(
        "fetch_date", fetch_date
    )


def parse_dump_lines(lines: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Parse the JSON lines in the `value` column of a batch or streaming DataFrame, with `user_id` as a string.

    String ids are unchanged, and integer ids keep every digit. Float ids are expanded to their exact value in plain
    digits and flagged as `repaired`; lost precision is not recovered. Floats of more than 38 digits are not valid ids
    and stay in scientific notation.
    """
    parsed = posexplode(
        from_json("value", ArrayType(schema), {"mode": "FAILFAST"})
    ).alias("position", "record")
    records = lines.filter(col("value").rlike(r"\S")).select("value", *keep, parsed)
    raw_id = col("record.user_id")
    # Reparse a line only when its id looks like a float, to check whether the id is a quoted string.
    variant_id = from_json("value", "array<struct<user_id variant>>")[col("position")][
        "user_id"
    ]
    is_float = raw_id.rlike("^-?[0-9]+[.eE]") & (
        schema_of_variant(variant_id) != "STRING"
    )
    with_digits = records.withColumn(
        "digits", when(is_float, format_double_as_integer(raw_id.try_cast("double")))
    )
    columns = (
        coalesce("digits", raw_id) if name == "user_id" else col("record")[name]
        for name in schema.names
    )
    aliased_columns = (
        column.alias(name) for column, name in zip(columns, schema.names)
    )
    return with_digits.select(
        *aliased_columns, *keep, isnotnull("digits").alias("repaired")
    )


def read_dump_lines(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read shards like `read_json_lines`, using `parse_dump_lines` to normalize user ids and add `repaired`."""
    return parse_dump_lines(
        spark.read.options(**JSON_LINES_OPTIONS, **options).text(path), schema
    )


def _folder_name() -> Column:
    """Return the parent folder name of each row's source file, or the partition value for `folder=<value>`."""
    name = unescape_path(
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    )
    return when(
        name.startswith("folder="), unescape_path(substring_index(name, "=", -1))
    ).otherwise(name)


def _shard_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != "folder"])


def read_state_folders(
    spark: SparkSession, root: str, schema: StructType, **options: str
) -> DataFrame:
    """Read shards in per-state folders like `read_dump_lines`, adding each shard's folder name as `folder`."""
    lines = (
        spark.read.options(**JSON_LINES_OPTIONS, **options)
        .text(root)
        .withColumn("folder", _folder_name())
    )
    return parse_dump_lines(lines, _shard_schema(schema), "folder")


def scan_dump(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    by_state: bool,
) -> DataFrame:
    """Read the same rows as `read_dump_lines` (`read_state_folders` if `by_state`) with Spark's native JSON scan.

    The native scan prunes unused columns and skips a record at the first field that fails a pushed-down filter.
    `user_id` is read as a variant, which distinguishes strings from floats but stores a number's value rather than its
    original text. As a result, digits followed by `.0` are preserved, and a number of more than 38 digits fails the
    read instead of losing precision.
    """
    fields = (
        StructField(field.name, VariantType()) if field.name == "user_id" else field
        for field in schema
    )
    scan_schema = StructType(list(fields))
    df = (
        reader.schema(_shard_schema(scan_schema) if by_state else scan_schema)
        .options(**JSON_LINES_OPTIONS)
        .json(path)
    )

    raw_id = col("user_id").cast("string")
    is_float = raw_id.rlike("^-?([0-9]+[.]|Infinity)") & (
        schema_of_variant("user_id") != "STRING"
    )
    overflow = raise_error(
        "a user_id is a number of over 38 digits; convert the dump with repair_float_user_ids"
    )
    user_id = when(
        is_float,
        coalesce(format_double_as_integer(raw_id.try_cast("double")), overflow),
    ).otherwise(raw_id)
    return df.withColumns(
        {"user_id": user_id, **({"folder": _folder_name()} if by_state else {})}
    )


def _parse_records(
    records: DataFrame, schema: StructType, files_df: DataFrame, dialect: dict[str, str]
) -> DataFrame:
    """Parse CSV `records` (file, record) and join the partition columns from `files_df` (one row per `file`)."""
    # Prepend an empty field to each record, since the parser would otherwise strip a leading byte order mark.
    data_fields = (field for field in schema if field.name not in files_df.columns[1:])
    padded_schema = StructType([StructField("_padding", StringType()), *data_fields])
    parsed = from_csv(concat(lit(","), "record"), padded_schema.toDDL(), dialect)
    # A generator is evaluated once per row, regardless of downstream filters.
    parsed_df = records.select(col("file").alias("_file"), inline(array(parsed)))
    if partition_cols := files_df.columns[1:]:
        # Safe to broadcast: one row per file is less than Spark already holds to plan the scan.
        parsed_df = parsed_df.join(
            broadcast(files_df.toDF("_file", *partition_cols)), "_file"
        )
    return parsed_df.drop("_file", "_padding")


def _list_files(
    rows: DataFrame, path: str, options: dict[str, str]
) -> tuple[DataFrame, list[str]]:
    """Return the files at `path` and their partition column names. Partition column types match those in `rows`."""
    reader = rows.sparkSession.read.format("binaryFile").options(**options)
    files_df = reader.load(path)
    partition_cols = files_df.columns[files_df.columns.index("content") + 1 :]
    if partition_cols:
        schema = StructType(
            [
                *files_df.drop(*partition_cols).schema,
                *(rows.schema[name] for name in partition_cols),
            ]
        )
        files_df = reader.schema(schema).load(path)
    return files_df, partition_cols


def _split_large_files(
    unsplit_df: DataFrame, path: str, dialect: dict[str, str], options: dict[str, str]
) -> DataFrame:
    """Return the rows of `unsplit_df`, reading by byte range if a large file would cause a straggler task.

    An unsplittable file is still parsed by one task. If it is large, its rows are repartitioned for downstream work.
    """
    spark = unsplit_df.sparkSession
    size = estimate_size_bytes(unsplit_df)
    if size <= 2 * _CSV_BYTES_PER_TASK:
        return unsplit_df
    split_bytes = min(
        max(size // spark.sparkContext.defaultParallelism, _CSV_BYTES_PER_TASK),
        _MAX_CSV_BYTES_PER_TASK,
    )
    (files_df, partition_cols), is_large = (
        _list_files(unsplit_df, path, options),
        col("length") >= 2 * split_bytes,
    )

    largest_file = (
        files_df.filter(is_large & ~is_compressed())
        .select("path", "length")
        .orderBy(desc("length"))
        .first()
    )
    first_bytes = (
        paths.read_first_bytes(spark, largest_file.path, _MAX_HEADER_BYTES)
        if largest_file
        else b""
    )
    dfs = []
    if header_match := re.match(
        rb"[^\r\n]+\r?\n", first_bytes.removeprefix(codecs.BOM_UTF8)
    ):
        records, is_unsplit = split_records(
            spark, path, header_match[0], split_bytes, **options
        )
        dfs.append(
            _parse_records(
                records,
                unsplit_df.schema,
                files_df.select(file_key(), *partition_cols),
                dialect,
            )
        )
        unsplit_df = unsplit_df.filter(is_unsplit)
        files_df = files_df.filter(is_unsplit)

    unsplit_bytes, num_large_files = files_df.agg(
        F.sum("length"), count_if(is_large)
    ).first()
    if num_large_files:
        logger.warning(
            "%d large files of %s cannot be cut, so each is parsed by one task",
            num_large_files,
            path,
        )
        dfs.append(unsplit_df.repartition(unsplit_bytes // split_bytes))
    elif unsplit_bytes or not dfs:
        dfs.append(unsplit_df)
    return reduce(DataFrame.unionByName, dfs)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the declared columns of a CSV file or folder by header name, dropping any others, such as an index.

    Empty fields are read as null and quoted empty fields as empty strings. Multiline values are supported, and a large
    file is still split across tasks unless it is compressed or has quotes inside unquoted values. Partition folders
    add columns.
    """
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    check_schema(file_schema, schema, path)
    # By default, quoted empty fields are also read as null. A null sentinel found in no file keeps the two distinct.
    dialect = {**CSV_DIALECT, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    unsplit_df = (
        spark.read.schema(file_schema)
        .options(**dialect, **options, multiLine=True)
        .csv(path)
    )
    return _split_large_files(unsplit_df, path, dialect, options).select(*schema.names)
