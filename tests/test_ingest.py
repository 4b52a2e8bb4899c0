"""Tests for CSV export ingestion. All files, including the deliberately malformed ones, are synthetic."""

import csv
from random import Random

import pytest

from changelake.frames import create_small_dataframe
from changelake.plans.ingest import load_csv_folder
from changelake.plans.inspection import csv_scan_inferred
from changelake.settings import RECORDS_IN_FIELD
from changelake.sinks.database import FolderDatabase
from changelake.sources.csv_archive import unpack_archive
from changelake.sources.csv_files import read_export
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    spark_settings,
)

COMPLETE_EXPORT = {
    "A.csv": "Id,Unit Price ($)\n1,2.5\n1,2.5\n\n2,NA\n3,4,5\n",
    "b-2.csv": "x\n",
    "c.csv": "day\n2024-01-01",
}


@pytest.fixture
def database(spark, tmp_path):
    return FolderDatabase(spark, str(tmp_path / "loaded" / "tables"))


@pytest.fixture
def load(spark, tmp_path, database):
    def write_and_load(files):
        for name, text in files.items():
            (tmp_path / name).write_text(text)
        return collect_rows(
            load_csv_folder(
                spark, str(tmp_path), database, str(tmp_path / "loaded" / "rejects")
            )
        )

    return write_and_load


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "letters", ['ab ,"\\é', 'ab ,"\\é\n\r'], ids=["plain", "line breaks"]
)
def test_csv_round_trips_when_split_across_tasks(
    spark, tmp_path, as_if_large, letters, line_end
):
    rng = Random(0)
    rows = [
        (str(n), *("".join(rng.choices(letters, k=rng.randrange(9))) for _ in "ab"))
        for n in range(600)
    ]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("Id", "Note, first", "Second"), *rows]
        )

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        export = read_export(spark, str(tmp_path), "notes.csv")

        assert export.header == ("Id", "Note, first", "Second")
        assert_same_rows(
            export.good_rows(), [tuple(value or None for value in row) for row in rows]
        )


def read_text(spark, directory, text, split_bytes=1 << 20):
    (directory / "notes.csv").write_text(text)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        return read_export(spark, str(directory), "notes.csv")


@pytest.mark.parametrize("count", [1000, 150_000])
def test_unclosed_quote_rejects_one_record_regardless_of_file_size(
    spark, tmp_path, count
):
    lines = [f'{n},"stray' if n == 5 else f"{n},fine" for n in range(count)]

    export = read_text(spark, tmp_path, "\n".join(["id,note", *lines]))

    assert export.good_rows().where("c1 = 'fine'").count() == count - 1
    assert collect_rows(export.bad_records().select("bad_text")) == [('5,"stray',)]


def test_multiline_fields_are_parsed_despite_unclosed_quotes(
    spark, tmp_path, as_if_large
):
    expected = {
        "plain": "plain",
        '"a, b"': "a, b",
        '"one\n\n""two""\n"': 'one\n\n"two"\n',
        '""': None,
        '5" cd': '5" cd',
    }
    raw_notes = Random(1).choices([*expected, '"stray'], k=400)
    text = "".join(f"{n},{note}\n" for n, note in enumerate(raw_notes))

    export = read_text(spark, tmp_path, f'id,"the\nnote"\n{text}', split_bytes=500)

    assert export.header == ("id", "the\nnote")
    assert_same_rows(
        export.good_rows(),
        [
            (str(n), expected[note])
            for n, note in enumerate(raw_notes)
            if note in expected
        ],
    )
    assert export.bad_records().count() == raw_notes.count('"stray')


def test_ambiguous_quote_pair_raises_instead_of_merging_records(spark, tmp_path):
    text = "\n".join(
        [
            "id,note",
            '0,"stray',
            *(f"{n},fine" for n in range(1, 99)),
            '99,twelve inches, or 12"',
        ]
    )

    with pytest.raises(ValueError, match="line 2 .* look like records"):
        read_text(spark, tmp_path, text)
    with spark_settings(spark, {RECORDS_IN_FIELD: "100"}):
        assert read_text(spark, tmp_path, text).good_rows().count() == 1


def test_export_is_not_rescanned_after_parsing(spark, tmp_path):
    export = read_text(spark, tmp_path, 'id,note\n1,"two\nlines"\n2,one line\n')

    assert not any(name.endswith(".csv") for name in export.records.inputFiles())


@pytest.mark.parametrize(
    "name", ["a.csv", "_a.csv", ".csv", "10:30.csv", "a=b %41 {*}.csv"]
)
def test_archive_with_many_unclosed_quotes_unpacks_into_few_files_without_data_loss(
    spark, tmp_path, name
):
    raw_records = [f'{n},"open\nend' if n % 3 == 0 else f"{n},fine" for n in range(300)]
    files_df = create_small_dataframe(
        spark, [(name, "id,note")], "file_name string, header_text string"
    )
    schema = "record_no bigint, file_name string, record_text string"
    records_df = create_small_dataframe(
        spark, [(n, name, text) for n, text in enumerate(raw_records)], schema
    )

    unpack_archive(files_df, records_df.repartition(2), str(tmp_path))

    export = read_export(spark, str(tmp_path), name)
    assert len(list_data_files(tmp_path)) == 4
    assert_same_rows(
        export.good_rows(), [(str(n), "fine") for n in range(300) if n % 3]
    )
    assert_same_rows(
        export.bad_records().select("bad_text"), [(text,) for text in raw_records[::3]]
    )


def test_folder_load_reads_three_files_and_quarantines_bad_records(
    spark, tmp_path, load, database
):
    report = load(
        {**COMPLETE_EXPORT, "d.csv": "fourth\n1\n", "0.CSV": "other case\n1\n"}
    )

    assert report == [
        ("a", "A.csv", "id,unit_price", 3, 1),
        ("b_2", "b-2.csv", "x", 0, 0),
        ("c", "c.csv", "day", 1, 0),
    ]
    assert database.read("a").dtypes == [("id", "bigint"), ("unit_price", "double")]
    assert_same_rows(database.read("a"), [(1, 2.5), (1, 2.5), (2, None)])
    assert collect_rows(database.read("c")) == [("2024-01-01",)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "loaded/rejects/a")).select("bad_text")
    ) == [("3,4,5",)]


def test_reload_overwrites_schema_and_rows(load, database):
    load(COMPLETE_EXPORT)
    load({"A.csv": "Code\nx\n"})

    assert database.read("a").dtypes == [("code", "string")]
    assert [database.read(table).count() for table in ("a", "c")] == [1, 1]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"a.csv": "x\n", "b.csv": "x\n", "c.txt": "x\n"}, "holds 2 CSV files"),
        ({**COMPLETE_EXPORT, "a.csv": "x\n"}, "Several names become a"),
        ({**COMPLETE_EXPORT, "c.csv": "a b,a-b\n"}, "Several names become a_b"),
        ({**COMPLETE_EXPORT, "c.csv": ""}, "has no header"),
    ],
)
def test_invalid_folder_raises_before_any_write(tmp_path, load, files, complaint):
    with pytest.raises(ValueError, match=complaint):
        load(files)

    assert not (tmp_path / "loaded").exists()


def test_missing_folder_raises(spark, tmp_path, database):
    with pytest.raises(FileNotFoundError):
        load_csv_folder(
            spark, str(tmp_path / "nowhere"), database, str(tmp_path / "rejects")
        )


def test_scan_returns_all_valid_records_with_inferred_schema(spark, dataset):
    actual = csv_scan_inferred(spark, dataset.path)

    parsers = [
        {"bigint": int, "double": float, "string": str}[data_type]
        for _, data_type in actual.dtypes
    ]
    raw_rows = dataset.query(
        "select list_resize(texts, 7) from csv_rows where file_name = 'salesorder.csv' and is_good"
    )
    expected = [
        tuple(text and parse(text) for text, parse in zip(row, parsers, strict=True))
        for (row,) in raw_rows
    ]
    assert dict(actual.dtypes).items() >= {
        ("lineitem", "bigint"),
        ("orderqty", "double"),
        ("orderdate", "string"),
    }
    assert_same_rows(actual, expected)
