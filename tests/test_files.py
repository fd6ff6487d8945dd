"""Tests for reading and writing files on disk. All log rows and malformed lines are synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from tastemill.plans import ingest, inspect
from tastemill.queries import intake
from tastemill.schemas import INTERACTIONS_SCHEMA, RATINGS_SCHEMA
from tastemill.session import configured
from tastemill.sources import formats
from tastemill.sources.lines import scan_lines
from tastemill.sources.tables import table
from tests import awkward
from tests.support import assert_rows

DIRTY_LOG = """timestamp,rating,parent_asin,user_id
1609459200000,5.0,B,u2
1609459199999,4.0,A,u10
1577836800000,1.0,B,u2
1609459200000,6.0,A,u2
1577836800000,,C,u10
1640995200000,0.0,0700,NA
1640995200000,3.0,A,
"""


def write_gzip(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    return str(path)


def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            formats.sink_parquet(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for file_idx in range(3):
        (tmp_path / f"{file_idx}.txt").write_text(
            "".join(f"{file_idx * 500 + n}\n" for n in range(1, 501))
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines = scan_lines(spark, str(tmp_path)).select("line_id", "raw_line")
        assert_rows(lines, [(n, str(n)) for n in range(1, 1501)])


def make_log_lines(n_rows: int) -> list[str]:
    return [
        "user_id,parent_asin,rating,timestamp",
        *(f"u{n},i{n},5,{n}" for n in range(1, n_rows + 1)),
    ]


def test_profile_reports_raw_columns_and_values(spark, tmp_path, reports):
    text = "user_id,shop,parent_asin,rating,timestamp\nu,7,0700,five,2021-01-01\nv,8,i,,2021-01-02\nw,9,i,4.5,\n"
    stats = inspect.profile_ratings(spark, write_gzip(tmp_path / "log.csv.gz", text))
    assert ("totals", "rows", 3) in stats.collect()
    report = dict(reports())["rating log"]
    assert [tuple(column.values()) for column in report["columns"]] == [
        (1, "user_id", "string", 0, 0, 3),
        (2, "shop", "bigint", 0, 3, 0),
        (3, "parent_asin", "string", 0, 1, 2),
        (4, "rating", "string", 1, 1, 1),
        (5, "timestamp", "string", 1, 0, 2),
    ]
    assert report["first_rows"][0] == dict(
        zip(*(line.split(",") for line in text.split()[:2]))
    )


def test_profiles_each_column_of_csv_files_with_unknown_schema(
    spark, tmp_path, reports
):
    write_gzip(
        tmp_path / "a.csv.gz",
        '"broken\n\nid,Id,id,note\n1,x,y,NaN\n+2,x,z,1e3\nid,Id,id,note\n3\n',
    )
    write_gzip(tmp_path / "b.csv.gz", 'id\n"4"\n')
    write_gzip(tmp_path / "c.csv.gz", "unused\n")
    expected = [
        ("id", "bigint", 0, 0, 3, 0, 3),
        ("Id", "string", 1, 0, 0, 2, 1),
        ("note", "double", 1, 1, 1, 0, 1),
        ("unused", "string", 3, 0, 0, 0, 0),
    ]
    assert_rows(
        inspect.inspect_csv_lines(scan_lines(spark, str(tmp_path))),
        [(*row, 3, 3) for row in expected],
    )
    assert dict(reports())["csv files"]["first_records"][0] == [
        ("id", "1"),
        ("Id", "x"),
        ("id", "y"),
        ("note", "NaN"),
    ]


def test_job_count_is_independent_of_nesting_depth(spark, tmp_path):
    def count_jobs(depth: int) -> int:
        dump_path = write_gzip(
            tmp_path / f"{depth}.jsonl.gz", '{"a": [' * depth + "1" + "]}" * depth
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", dump_path)
        assert inspect.inspect_reviews(spark, dump_path).count() == depth
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(dump_path))

    assert count_jobs(1) == count_jobs(300)


def test_invalid_reviews_are_counted_as_rejected(spark, tmp_path, reports):
    review = '{"user_id": "u", "parent_asin": "i", "rating": 4, "timestamp": 7}'
    dump_path = write_gzip(
        tmp_path / "dump.jsonl.gz",
        "\n".join([review, review, " ", "{", review.replace("4", '"4"')]),
    )
    assert_rows(
        ingest.reviews_to_ratings(scan_lines(spark, dump_path), str(tmp_path / "csv")),
        [("u", "i", 4.0, 7)],
    )
    assert dict(reports())["reviews reduced to ratings"] == {"rows": 4, "set_aside": 2}


def test_schema_inference_finds_nested_fields(spark, awkward_dir, reports):
    fields = {
        row.field_path: row
        for row in intake.inspect_review_dump(spark, awkward_dir).collect()
    }
    expected = {
        "User_id": ("string", 1),
        "deep": ("struct", 1),
        "deep.er": ("struct", 1),
        "deep.er.est": ("array", 1),
        "deep.er.est.leaf": ("boolean", 1),
        "helpful_vote": ("double", 1),
        "images": ("string", 3),
        "images.url": ("string", 1),
        "images.width": ("double", 1),
        "never": ("string", 0),
        "rating": ("string", 122),
        "text": ("string", 1),
        "title": ("array", 1),
        "verified_purchase": ("string", 121),
    }
    assert set(fields) == {*expected, "user_id", "parent_asin", "timestamp"}
    assert {
        path: (fields[path].data_type, fields[path].n_present) for path in expected
    } == expected
    assert fields["timestamp"].data_type == "double"
    assert {(row.n_records, row.n_corrupt) for row in fields.values()} == {
        (118 + len(awkward.EDGE_CASE_REVIEWS), 7)
    }
    assert len(dict(reports())["review dump"]["first_records"]) == 5


@pytest.fixture
def held_out(spark, tmp_path) -> str:
    rows = [(user, user, item, 1.0, 0) for user, item in enumerate([1, 6, 0, 5, 1])]
    spark.createDataFrame(rows, INTERACTIONS_SCHEMA).write.parquet(
        str(tmp_path / "interactions")
    )
    return str(tmp_path / "interactions")


def write_lists(spark, path: Path, recs_by_user: dict[int, list[int]]) -> str:
    rows = [
        (user, item, 10 * rank)
        for user, items in recs_by_user.items()
        for rank, item in enumerate(items)
    ]
    spark.createDataFrame(
        rows, "user_idx long, item_idx long, rec_rank long"
    ).write.parquet(str(path))
    return str(path)
