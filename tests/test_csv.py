import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import col

from hearthcast.functions.csv_cells import split_cells
from hearthcast.functions.names import clean_name, clean_name_column
from hearthcast.operators.columns import Untrainable, assign_column_roles
from hearthcast.plans import publishing, uploads
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources import csv_files
from hearthcast.sources.tables import read_uploaded_lines
from hearthcast.sources.topics import FolderTopic
from tests.statements import BATCH_JOBS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    is_finite,
    read_rows,
    collect_rows,
    write_csv_lines,
)

# Synthetic data with the defects typical of hand-edited CSV files.
EDGE_CASE_FILES = {
    ("train", 1): [
        "",
        "   ",
        "a,b,c,d,e,f,g,h",
        '1,2," 3 ",4,,6,7,8e0',
        "1,2,3,4,5,6,7",
        '1,2,3,4,5,6,7,"1,250.00"',
        "a,b,c,d,e,f,g,h",
        '1,2,3,4,5,6,"7,8',
        "1,2,3,4,5,6,7,NaN",
    ],
    ("stream", 2): ["only,a,header"],
    ("stream", 3): ["", " "],
    ("legacy", 4): ["1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7,8"],
    ("odd/name=%", 5): [
        ' 3.5 m-x,Price,price,"a ""b"", c",,Área,área,big,when,never',
        "1,TRUE,2.5,x,,1,1,9223372036854775808,2024-02-29,2023-02-29",
        "+2,false,3,y, ,2,,1,2024-12-31,2024-01-01",
    ],
}


def run_split_cells(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [
        row["cells"]
        for row in collect_rows(df.select(split_cells(col("line")).alias("cells")))
    ]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(5)
    rows = [
        ["".join(rng.choices('ab ,"é$\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    rows.append(["x", 'long, "text" ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert run_split_cells(spark, buffer.getvalue().splitlines()) == rows


def test_unclosed_quote_extends_to_end_of_line(spark):
    assert run_split_cells(spark, ['1,"2,3', '"', ",", '"",']) == [
        ["1", "2,3"],
        [""],
        ["", ""],
        ["", ""],
    ]


def test_name_cleaning_matches_in_python_and_spark(spark):
    names = {
        " lot size ": "lot_size",
        "a.b-c": "a_b_c",
        " 3.5 m-x": "f_3_5_m_x",
        "\t Área (m²) ": "Área_(m²)",
        "²nd": "²nd",
        "": "",
        "f_1": "f_1",
    }
    df = spark.createDataFrame([(name,) for name in names], "name string")
    assert [clean_name(name) for name in names] == list(names.values())
    assert [
        row["name"]
        for row in collect_rows(df.select(clean_name_column("name").alias("name")))
    ] == [*names.values()]


def test_assigns_label_and_feature_columns():
    assert assign_column_roles(["x", "price", "y"], [True] * 3).label == "price"
    roles = assign_column_roles(
        ["id", "2nd floor", "note", "", "Price"],
        [True, True, False, True, True],
        exclude=["id"],
    )
    assert (roles.label, roles.features) == ("Price", ["f_2nd_floor", "_c3"])


@pytest.mark.parametrize(
    "names, numeric, status",
    [
        (["a.b", "A-b", "price"], [True] * 3, "name_clash"),
        (["a", "price"], [True, False], "label_not_numeric"),
        (["a", "price"], [False, True], "no_features"),
    ],
)
def test_rejects_untrainable_columns(names, numeric, status):
    with pytest.raises(Untrainable) as exc_info:
        assign_column_roles(names, numeric)
    assert exc_info.value.status == status


@pytest.mark.parametrize(
    "job",
    [job for job in BATCH_JOBS if job.__module__ == uploads.__name__],
    ids=lambda job: job.__name__,
)
def test_upload_jobs_match_sql_on_edge_case_files(spark, tmp_path, job):
    write_csv_lines(tmp_path, EDGE_CASE_FILES)
    assert_matches_sql(job(spark, str(tmp_path)), BATCH_JOBS[job], tmp_path)


def test_infers_column_types(spark, tmp_path):
    write_csv_lines(tmp_path, EDGE_CASE_FILES)
    inferred_df = (
        uploads.csv_infer_schema(spark, str(tmp_path))
        .filter("file_id = 5")
        .orderBy("position")
    )
    expected = "integer boolean double string string integer integer double date string"
    assert [
        row["inferred_type"] for row in collect_rows(inferred_df)
    ] == expected.split()


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    write_csv_lines(tmp_path, EDGE_CASE_FILES)
    uploads.csv_scan_houses(spark, str(tmp_path), str(tmp_path / "out"))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/houses/status=wrong_cell_count")
    )
    assert {row["line"] for row in collect_rows(quarantined_df)} == {
        "1,2,3,4,5,6,7",
        '1,2,3,4,5,6,"7,8',
    }


def test_staged_part_files_concatenate_to_original_bytes(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    files = {
        ("big", 1): [f"{i},é\r" if i % 7 else "" for i in range(3000)],
        ("007", 2): ["﻿with,a,mark"],
        ("", 3): ["no folder", " "],
    }
    write_csv_lines(tmp_path, files | {("big", 1): ["an earlier, longer copy"] * 5000})
    uploads.stage_csv_files(spark, str(tmp_path), str(tmp_path / "out"))
    write_csv_lines(tmp_path, files)
    summary_df = uploads.stage_csv_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(summary_df, BATCH_JOBS[uploads.stage_csv_files], tmp_path)

    parts = sorted((tmp_path / "out/uploads/folder=big/file_id=1").glob("part-*"))
    assert len(parts) > 1
    assert (
        b"".join(part.read_bytes() for part in parts)
        == "".join(f"{line}\n" for line in files["big", 1]).encode()
    )
    staged_df = csv_files.read_lines(spark, str(tmp_path / "out/uploads")).filter(
        "file_id = 1"
    )
    assert_same_rows(staged_df, read_uploaded_lines(spark, str(tmp_path), "big"))


def test_staging_does_not_read_previous_uploads(spark, tmp_path):
    def upload(file_id):
        lines_df = spark.range(3).selectExpr(
            "'train' folder", f"{file_id} file_id", "id line_no", "string(id) line"
        )
        return [
            row.file_id
            for row in csv_files.stage_lines(lines_df, str(tmp_path)).collect()
        ]

    assert upload(1) == [1]
    # Corrupt the first upload's part files so that reading them would fail checksum verification.
    for part in tmp_path.glob("folder=train/file_id=1/part-*"):
        part.write_bytes(b"?" * part.stat().st_size)
    assert upload(2) == [2]


def test_staging_detects_incomplete_file(spark, tmp_path, monkeypatch):
    write_csv_lines(tmp_path, EDGE_CASE_FILES)
    scan = csv_files._scan_staged
    monkeypatch.setattr(
        csv_files,
        "_scan_staged",
        lambda *args: scan(*args).filter("line <> '1,2,3,4,5,6,7'"),
    )
    with pytest.raises(OSError, match="incomplete"):
        uploads.stage_csv_files(spark, str(tmp_path))


def test_staging_detects_reordered_lines(spark, tmp_path, monkeypatch):
    write_csv_lines(tmp_path, {("train", 1): ["h1,h2", "1,a", "2,b", "3,c"]})
    scan = csv_files._scan_staged
    swaps = {"1,a": "2,b", "2,b": "1,a"}
    monkeypatch.setattr(
        csv_files,
        "_scan_staged",
        lambda *args: scan(*args).replace(swaps, subset=["line"]),
    )
    with pytest.raises(OSError, match="altered"):
        uploads.stage_csv_files(spark, str(tmp_path))


def test_staging_verifies_noncontiguous_line_numbers_across_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = spark.range(4000).selectExpr(
        "'big' folder", "id % 2 file_id", "id * id + 5 line_no", "string(id) line"
    )
    summary_df = csv_files.stage_lines(lines_df, str(tmp_path / "out"))
    actual_df = summary_df.select("file_id", "n_lines", "first_line", "last_line")
    assert sorted(map(tuple, actual_df.collect())) == [
        (0, 2000, "0", "3998"),
        (1, 2000, "1", "3999"),
    ]


def test_read_lines_preserves_line_numbers_across_input_splits(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    lines_by_file = {
        "b.csv": [f"{i},b" for i in range(2000)],
        "a.csv": ["h1,h2", "", "1,a"],
    }
    (tmp_path / "sent").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "sent" / name).write_text("\r\n".join(lines))
    expected = [
        {"file_id": file_id, "folder": "sent", "line_no": line_no, "line": line}
        for file_id, name in enumerate(sorted(lines_by_file), start=1)
        for line_no, line in enumerate(lines_by_file[name], start=1)
    ]
    assert_same_rows(csv_files.read_lines(spark, str(tmp_path / "sent")), expected)


def test_districts_are_published_in_file_order_using_per_file_headers(spark, tmp_path):
    files = {
        ("census", 9): ["target,MedInc,medinc", "2.5,-1,7", "", "n/a,", "2.5,-1,7"],
        ("census", 3): [
            ",".join([*DISTRICT.wire_fields, "target"]),
            "1,2,3,4,5,6,7,8,0.30000000000000004",
        ],
        ("train", 1): ["MedInc", "99"],
    }
    write_csv_lines(tmp_path, files)
    published = collect_rows(
        publishing.publish_districts(spark, str(tmp_path)).orderBy("id")
    )
    assert [json.loads(row["payload"]) for row in published] == [
        {
            "id": 0,
            **dict(zip(DISTRICT.wire_fields, range(1, 9))),
            "actual_price": 0.1 + 0.2,
        },
        {"id": 1, "MedInc": -1, "actual_price": 2.5},
        {"id": 2},
        {"id": 3, "MedInc": -1, "actual_price": 2.5},
    ]
    assert [row["med_inc"] for row in published] == [1, -1, None, -1]


@pytest.mark.parametrize("limit, n_sent", [(3, 3), (0, 201), (None, 201), (10**6, 201)])
def test_limit_publishes_first_n_records(spark, tiny_tables, limit, n_sent):
    published = collect_rows(
        publishing.publish_first_records(spark, tiny_tables, limit=limit).orderBy("id")
    )
    ids = sorted(row["district_id"] for row in read_rows(tiny_tables, "districts"))
    assert [(row["id"], row["district_id"]) for row in published] == list(
        enumerate(ids[:n_sent])
    )


def test_publish_houses_appends_payloads_without_id_or_price(spark, tables, tmp_path):
    publishing.publish_houses(spark, tables, str(tmp_path))
    published = collect_rows(publishing.publish_houses(spark, tables, str(tmp_path)))
    expected = [
        {"house_id": row["house_id"]}
        | {
            wire_field: float(row[name]) if is_finite(row[name]) else None
            for wire_field, name in HOUSE.columns.items()
        }
        for row in read_rows(tables, "houses")
    ]
    for row in published:
        expected_payload = {
            name: row[name] for name in HOUSE.wire_fields if row[name] is not None
        }
        assert json.loads(row.pop("payload")) == expected_payload
    assert_same_rows(published, expected)
    topic_df = FolderTopic(spark, str(tmp_path / "house_requests")).read()
    assert topic_df.select("message_id").distinct().count() == 2 * len(expected)
