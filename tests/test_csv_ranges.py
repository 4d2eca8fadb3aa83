"""Tests comparing byte-range CSV reads with Spark's whole-file reader. The malformed files are synthetic."""

import codecs
import gzip
import random

import pytest
from pyspark.sql.types import StructType

from reviewmill.sources import readers, writers
from reviewmill.sources.csv_ranges import split_records
from reviewmill.sources.inputs import read
from tests.support import assert_same_rows, make_df, physical_plan

PAIR_SCHEMA = StructType().add("a", "string").add("b", "string")


@pytest.fixture
def read_both_ways(spark, monkeypatch):
    """Return a function that reads a path both as whole files and in byte ranges of a given size."""

    def read_twice(path, schema: StructType, range_bytes: int):
        whole_file_df = readers.read_csv(spark, str(path), schema)
        with monkeypatch.context() as patch:
            patch.setattr(readers, "_CSV_BYTES_PER_TASK", range_bytes)
            patch.setattr(readers, "_MAX_CSV_BYTES_PER_TASK", range_bytes)
            return whole_file_df, readers.read_csv(spark, str(path), schema)

    return read_twice


def is_read_by_ranges(df) -> bool:
    plan = physical_plan(df)
    return "FileScan text" in plan and "FileScan csv" not in plan


@pytest.mark.parametrize("range_bytes", [701, 4096])
def test_values_round_trip_across_range_boundaries(
    spark, read_both_ways, configure, tmp_path, range_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(range_bytes)

    def random_value() -> str | None:
        return rng.choice(
            [
                None,
                "".join(rng.choices(',""\\\r\n\n\t #\x00﻿aé😀', k=rng.randrange(12))),
            ]
        )

    df = make_df(
        spark,
        "a string, b string",
        [(random_value(), random_value()) for _ in range(2000)],
    )
    writers.write_csv(df.repartition(2), str(tmp_path / "with space"))
    _, split_df = read_both_ways(tmp_path / "with space", PAIR_SCHEMA, range_bytes)
    assert is_read_by_ranges(split_df)
    assert_same_rows(split_df, df)


def test_single_file_is_read_in_parallel_without_shuffle(
    spark, sample, read_both_ways, tmp_path
):
    reviews_df = read(spark, sample, "y_reviews")
    writers.write_csv(reviews_df.selectExpr("0 AS ``", "*").coalesce(1), str(tmp_path))
    _, split_df = read_both_ways(tmp_path, reviews_df.schema, 50_000)
    plan = physical_plan(split_df.filter("text IS NOT NULL"))
    assert plan.count("from_csv") == 1 and plan.count("Exchange") == plan.count(
        "BroadcastExchange"
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() >= 5
    assert_same_rows(split_df, reviews_df)


RECORDS = b'"x\ny","p\rq"\n\n  \t,\n"",#\n"a""\n""b",c\n' * 40
LAYOUTS = {
    "no final break": b"a,b\n" + RECORDS + b'last,"row"',
    "carriage returns": (b"a,b\n" + RECORDS).replace(b"\n", b"\r\n")
    + b'"bare\nfeed",z\r\n',
    "byte order mark": codecs.BOM_UTF8 + b"a,b\n" + RECORDS,
    "no quotes": b"a,b\n" + b"1,2\n" * 400,
    "a line over several ranges": b"a,b\n"
    + RECORDS
    + b'"start\n'
    + b"x" * 2000
    + b'",end\n'
    + RECORDS,
}
UNSPLITTABLE_LAYOUTS = {
    "stray quote": b"a,b\n" + RECORDS + b'5" nails,x\n' + RECORDS + b'7" nails,y\n',
    "lines of one value fill a range": b"a,b\n"
    + b'"'
    + b"line\n" * 400
    + b'",x\n'
    + RECORDS,
    "value left open": b"a,b\n" + RECORDS + b'x,"never closed\n',
    "non-character": b"a,b\n" + RECORDS + "u￿v,w\n".encode(),
    "carriage returns alone": b"a,b\r" + b"1,2\r" * 400,
}


@pytest.mark.parametrize("layout", [*LAYOUTS, *UNSPLITTABLE_LAYOUTS])
def test_every_layout_matches_whole_file_read(read_both_ways, tmp_path, layout):
    (tmp_path / "export.csv").write_bytes((LAYOUTS | UNSPLITTABLE_LAYOUTS)[layout])
    whole_file_df, split_df = read_both_ways(tmp_path, PAIR_SCHEMA, 400)
    assert is_read_by_ranges(split_df) == (layout in LAYOUTS)
    assert_same_rows(split_df, whole_file_df)


def test_compressed_file_is_parsed_whole_then_repartitioned(read_both_ways, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(b"a,b\n" + RECORDS, 0))
    whole_file_df, repartitioned_df = read_both_ways(tmp_path, PAIR_SCHEMA, 400)
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(repartitioned_df, whole_file_df)


def test_unsplittable_files_do_not_prevent_splitting_other_files(
    spark, read_both_ways, tmp_path
):
    csv_dir = tmp_path / "with space and é"
    csv_dir.mkdir()
    (csv_dir / "large.csv").write_bytes(b"a,b\n" + b'cut,"x\ny"\n' * 1000)
    unsplittable = {
        f"{name}.csv": content for name, content in UNSPLITTABLE_LAYOUTS.items()
    }
    unsplittable |= {
        "packed.csv.gz": gzip.compress(b"a,b\n" + RECORDS),
        "quoted header.csv": b'"a","b"\n' + RECORDS,
    }
    for name, content in (
        unsplittable | {"empty.csv": b"", "no rows.csv": b"a,b"}
    ).items():
        (csv_dir / name).write_bytes(content)
    assert_same_rows(*read_both_ways(csv_dir, PAIR_SCHEMA, 400))

    records_df, is_excluded = split_records(spark, str(csv_dir), b"a,b\n", 400)
    assert_same_rows(records_df.groupBy("record").count(), [('cut,"x\ny"', 1000)])
    excluded_df = spark.read.format("binaryFile").load(str(csv_dir)).filter(is_excluded)
    assert {
        row.path.rpartition("/")[2] for row in excluded_df.select("path").collect()
    } == set(unsplittable)


def test_partitioned_files_are_split_and_preserve_partition_values(
    spark, read_both_ways, tmp_path
):
    partitions = [("007", 2020), ("a/b c", 2020), ("7", None), (None, 2021)]
    records = [
        (f"{n}\n,", code, 'a "file"', year)
        for code, year in partitions
        for n in range(200)
    ]
    df = make_df(spark, "record string, code string, file string, year bigint", records)
    writers.write_csv(df.coalesce(1), str(tmp_path), ["code", "year"])
    _, split_df = read_both_ways(tmp_path, df.schema, 500)
    assert is_read_by_ranges(split_df) and split_df.dtypes == df.dtypes
    assert_same_rows(split_df, records)
    assert split_df.filter("code = '007'").count() == 200


def test_malformed_record_raises_error(read_both_ways, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b"a,b\n" + RECORDS + b"one,too,many\n" + RECORDS
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_both_ways(tmp_path, PAIR_SCHEMA, 400)[1].collect()
