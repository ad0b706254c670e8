"""Tests for reading the annotated training CSV files. The file contents defined here are synthetic."""

import csv
import io
import re
from random import Random

import pytest

from plaudit.jobs.training import load_records
from plaudit.plans.training import load_training_csv
from plaudit.sources import training_csv
from plaudit.sources.training_csv import parse_training_files, read_training_csv
from tests.comparing import assert_rows, records, run_sql
from tests.rows import make_df

csv.field_size_limit(2**20)


def parse_with_python(content):
    def parse_int(field):
        return (
            int(field)
            if re.fullmatch(r"[+-]?[0-9]+", field) and -(2**31) <= int(field) < 2**31
            else None
        )

    padded_rows = [
        (fields + [""] * 9)[:9]
        for fields in csv.reader(io.StringIO(content, newline=""))
        if fields
    ]
    return [
        (fields[0] or None, *map(parse_int, fields[1:8]), fields[8] or None)
        for fields in padded_rows[1:]
    ]


def random_file(seed):
    rng = Random(seed)

    def random_text():
        fragments = ['"', ",", "\n", "\r\n", "\\", " ", "#", "a", "è", "😂", "\t"]
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    labels = ["0", "1", "1", "2", "-1", "", "sì", "1.0", " 1", "2147483648"]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    buffer.write(line_ending * rng.randint(0, 1))
    writer.writerow(["comment", "positive", "id"])
    for _ in range(rng.randint(0, 40)):
        writer.writerow(
            [random_text(), *rng.choices(labels, k=7), random_text(), random_text()][
                : rng.choice([1, 2, 8, 9, 9, 9, 10])
            ]
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


CSV_CONTENTS = [
    "",
    "\n",
    "solo,intestazione",
    f'h\n1,,1,,,,,,"{"lungo, " * 50_000}"',
    *map(random_file, range(60)),
]
EXPECTED_RECORDS = [
    record for content in CSV_CONTENTS for record in parse_with_python(content)
]


def test_parses_csv_content_from_table(spark):
    assert_rows(
        parse_training_files(
            make_df(spark, enumerate(CSV_CONTENTS), "label_files")
        ).drop("file_id"),
        EXPECTED_RECORDS,
    )


def test_reads_csv_files_from_directory(spark, tmp_path):
    for index, content in enumerate(CSV_CONTENTS):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    assert_rows(read_training_csv(spark, str(tmp_path)).drop("file"), EXPECTED_RECORDS)


def test_reads_large_file_split_across_partitions(
    spark, tmp_path, change_setting, monkeypatch
):
    monkeypatch.setattr(training_csv, "LINES_PER_CHUNK", 3)
    change_setting("spark.sql.files.maxPartitionBytes", 5000)
    content = "\n" * 7 + '\n5" disk,,1,,,,,,a stray quote\n'.join(
        map(random_file, range(60))
    )
    (tmp_path / "all.csv").write_bytes(content.encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    assert_rows(
        read_training_csv(spark, str(tmp_path)).drop("file"), parse_with_python(content)
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_supports_custom_delimiter(spark, tmp_path, multi_line):
    (tmp_path / "labels.csv").write_text('h\n a;1;0;x;;;;;"uno; ""due"", tre\\"\n')
    expected = (" a", 1, 0, None, None, None, None, None, 'uno; "due", tre\\')
    assert_rows(
        read_training_csv(spark, str(tmp_path), ";", multi_line).drop("file"),
        [expected],
    )


def test_quarantines_invalid_records_with_reason(spark, tmp_path):
    files_df = make_df(
        spark,
        [(1, "h\na,,1,,,,,,bello\nb,,,,,,,,bello\nc,,2,,,,,,bello\nd,,0\n")],
        "label_files",
    )
    loaded_df = load_records(parse_training_files(files_df), str(tmp_path))
    expected = [
        ("a", True, None),
        ("b", False, "no_label"),
        ("c", False, "illegal_label"),
        ("d", False, "no_comment"),
    ]
    assert_rows(loaded_df.select("id", "usable", "reason"), expected)
    (training_partition,) = tmp_path.glob("*/use=training")
    assert spark.read.parquet(str(training_partition)).count() == 1


@pytest.mark.parametrize("tables", ["archive", "empty_archive"])
def test_archived_files_match_reference_parser(spark, request, tables):
    archive = request.getfixturevalue(tables)
    expected = [
        (file["file_id"], *record, record[2] in (0, 1) and record[8] is not None)
        for file in records(run_sql(archive, "FROM label_files"))
        for record in parse_with_python(file["content"])
    ]
    assert_rows(load_training_csv(spark, archive), expected)
