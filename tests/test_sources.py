"""Tests for file sources and stored tables. All ID numbers, license plates and malformed lines are synthetic."""

from __future__ import annotations

import csv as plain_csv
import gzip
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskframe import storage, workspace
from riskframe.operators.series import SeriesWindow
from riskframe.plans.folder_profile import (
    QUARANTINE_FOLDER,
    ProfileOptions,
    profile_deliveries,
    profile_folder,
)
from riskframe.queries import files_sql
from riskframe.queries.files import exchange_csv_dialects, read_csv_inferred
from riskframe.sources import csv, files, snapshots
from riskframe.sources.csv_folder import CsvFolder
from riskframe.sources.datasets import (
    Datasets,
    MissingColumnsError,
    UnparseableColumnsError,
)
from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    settings,
    lower_hot_key_threshold,
)

MULTILINE = csv.Dialect(multiline=True)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = text.encode("latin-1")
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def test_infers_numeric_types_and_keeps_identifiers_as_strings(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv.gz",
        'DNI,n,x,AÑO.1,code\n007,1,1.5,"a ""b"", c",01\nND,-,2,NA,02\n',
    )
    df = csv.read_csv(spark, path, pinned=csv.PINNED_NAMES | {"code"})
    assert df.dtypes == [
        ("DNI", "string"),
        ("n", "bigint"),
        ("x", "double"),
        ("AÑO.1", "string"),
        ("code", "string"),
    ]
    assert_rows_equal(
        df, [("007", 1, 1.5, 'a "b", c', "01"), (None, None, 2.0, None, "02")]
    )
    assert_rows_equal(
        csv.read_csv(spark, path, ["code", "DNI"], {"DNI": "int"}), [(1, 7), (2, None)]
    )


def test_quoted_newlines_require_multiline_dialect(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", 'n,note\nñ,"añ\nb"\n2,"ñ"\n3,"\n"\n')
    assert_rows_equal(
        csv.read_csv(spark, path, dialect=MULTILINE),
        [("ñ", "añ\nb"), ("2", "ñ"), ("3", "\n")],
    )
    with pytest.raises(csv.MalformedCsvError, match="multiline"):
        csv.read_csv(spark, path)


@pytest.mark.parametrize(
    "dialect", [csv.Dialect(), MULTILINE], ids=["by line", "multiline"]
)
@pytest.mark.parametrize(("name", "strays"), [("a.csv", [10]), ("a.csv.gz", [10, 500])])
def test_unclosed_quote_raises_malformed_csv_error(
    spark, tmp_path, dialect, name, strays
):
    lines = [f'P{n},"open' if n in strays else f"P{n},fine" for n in range(1000)]
    with pytest.raises(csv.MalformedCsvError, match=name):
        csv.read_csv(
            spark,
            write_file(tmp_path / name, "\n".join(["placa,note", *lines])),
            dialect=dialect,
        )


@pytest.mark.parametrize(
    "dialect", [csv.Dialect(), MULTILINE], ids=["by line", "multiline"]
)
def test_lines_with_extra_fields_raise_or_are_quarantined(spark, tmp_path, dialect):
    path = write_file(
        tmp_path / "a.csv", 'placa,prima,n\nA,1,55,3\n"B,b",2,4\nC 5" rim,3\nD,1,55,\n'
    )
    with pytest.raises(csv.MalformedCsvError, match="A,1,55,3"):
        csv.read_csv(spark, path, dialect=dialect)
    valid_df = csv.read_csv(
        spark, path, dialect=dialect, set_aside=str(tmp_path / "aside")
    )
    assert_rows_equal(valid_df, [("B,b", 2, 4), ('C 5" rim', 3, None)])
    quarantined_rows = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert [
        row.line_text.strip()
        for row in quarantined_rows
        if row.file_path.endswith("a.csv")
    ] == ["A,1,55,3", "D,1,55,"]


def test_round_trips_custom_delimiter_decimal_separator_and_encoding(
    spark, table, tmp_path
):
    dialect = csv.Dialect(";", ",", csv.UTF_8)
    rows = [("4.0", 1.5, "€;x"), ("1.000", -2e-9, "a,b")]
    csv.write_csv(
        table("t string, x double, u string", rows).coalesce(1),
        str(tmp_path / "a"),
        dialect,
        compress=False,
    )
    (part_file,) = (tmp_path / "a").glob("part-*")
    assert part_file.read_text("utf-8").splitlines() == [
        "t;x;u",
        '4.0;1,5;"€;x"',
        "1.000;-2,0E-9;a,b",
    ]
    assert_rows_equal(csv.read_csv(spark, str(tmp_path / "a"), dialect=dialect), rows)


def test_vehicle_registry_round_trips_in_both_dialects(spark, odd_folder):
    result_df = exchange_csv_dialects(spark, odd_folder)
    assert_matches_sql(
        result_df.drop("longitud_text"), files_sql.VEHICLES_IN_BOTH_DIALECTS, odd_folder
    )
    for dialect, number, text in (
        result_df.select("dialect", "longitud", "longitud_text").dropna().collect()
    ):
        assert (
            float(text.replace(",", ".")) == number
            and ("." if dialect == "semicolon" else ",") not in text
        )


def test_reads_pandas_float_formatted_integers_without_precision_loss(spark, tmp_path):
    write_file(
        tmp_path / "a.csv", "ID,PERIODO,X\n9007199254740993.0,201903.0,inf\n,,1.5\n"
    )
    result_df = Datasets(spark, str(tmp_path)).read(
        "a", {"id": "bigint", "periodo": "int", "x": "double"}
    )
    assert_rows_equal(
        result_df, [(9007199254740993, 201903, float("inf")), (None, None, 1.5)]
    )


def test_reports_unparseable_values_and_raises_above_threshold(spark, tmp_path):
    write_file(tmp_path / "a.csv", "n,x\n1,1\n2.5,2\nND,3\n4, \n5,5\n")
    strict_datasets = Datasets(
        spark, str(tmp_path), report_folder=str(tmp_path / "seen")
    )
    schema = {"n": "int", "x": "double"}
    with pytest.raises(UnparseableColumnsError, match=r"in n \(1, such as '2\.5'\)$"):
        strict_datasets.read("a", schema)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "seen/a/unreadable_cells")),
        [("n", 4, 1, "2.5"), ("x", 4, 0, None)],
    )
    assert replace(strict_datasets, max_unreadable=0.25).read("a", schema).count() == 5


def test_all_numeric_columns_are_parsed_once(spark, tmp_path, monkeypatch):
    # The invalid numeric values are synthetic.
    write_file(tmp_path / "a.csv", "n,x,empty\n1,,\ntwo,inf,ND\nthree,3,\n")
    original_parse = csv.parse_field
    parsed_columns = []
    monkeypatch.setattr(
        csv,
        "parse_field",
        lambda name, *args: parsed_columns.append(name) or original_parse(name, *args),
    )
    lenient_datasets = Datasets(
        spark, str(tmp_path), report_folder=str(tmp_path / "seen"), max_unreadable=1.0
    )
    lenient_datasets.read("a", {"n": "int", "x": "double", "empty": "double"})
    assert sorted(parsed_columns) == ["empty", "empty", "n", "n", "x"]
    report_df = spark.read.parquet(str(tmp_path / "seen/a/unreadable_cells"))
    assert_rows_equal(report_df, [("n", 3, 2, "three"), ("x", 2, 0, None)])


def test_validation_is_independent_of_file_name_and_compression(spark, tmp_path):
    for name in ("a.csv", "a.csv.gz", "_a.csv", "_a.csv.gz"):
        write_file(tmp_path / name, "\xef\xbb\xbfPLACA,n\r\nA,1\rB\n")
    validation_df = CsvFolder.read(spark, str(tmp_path), allow_damage=True).check(
        ["PLACA"]
    )
    assert_rows_equal(validation_df.drop("file_path"), [([], ["n"], 2, 1, 0, True)] * 4)


def test_part_files_require_matching_headers(spark, tmp_path):
    write_file(tmp_path / "parts.csv/a.csv", "AÑO,y\n1,2\n")
    write_file(tmp_path / "parts.csv/b.csv", "AÑO,y\n3,4\n")
    assert_rows_equal(
        csv.read_csv(spark, str(tmp_path / "parts.csv"), ["y"]), [(2,), (4,)]
    )
    write_file(tmp_path / "parts.csv/c.csv", "y,AÑO\n6,5\n")
    with pytest.raises(Exception, match=r"FAILED_READ_FILE"):
        csv.read_csv(spark, str(tmp_path / "parts.csv")).collect()


def test_reads_selected_columns_from_gzip_export(spark, tmp_path):
    csv.write_csv(
        spark.range(4).selectExpr("id AS x", "-id AS y"), str(tmp_path / "parts.csv.gz")
    )
    assert_rows_equal(
        csv.read_csv(spark, str(tmp_path / "parts.csv"), ["y"]),
        [(0,), (-1,), (-2,), (-3,)],
    )


def test_falls_back_to_alternate_extension_only_when_file_is_missing(spark, tmp_path):
    csv_path = write_file(tmp_path / "a.csv", "x\n1\n")
    gzip_path = write_file(tmp_path / "b.csv.gz", "x\n2\n")
    assert [
        csv.resolve_csv_path(spark, path)
        for path in (csv_path, csv_path + ".gz", gzip_path[:-3])
    ] == [csv_path, csv_path, gzip_path]
    with pytest.raises(FileNotFoundError, match=r"c\.csv or .*c\.csv\.gz"):
        csv.read_csv(spark, str(tmp_path / "c.csv"))


@pytest.mark.parametrize("compress", [True, False])
def test_export_round_trips_and_overwrites_previous_export(
    spark, table, tmp_path, compress
):
    texts = [" ñ ", "ND", "007", 'a,"b"\\', "two\r\nlines", "\n", "#x", "y" * 50_000]
    rows = [
        (text, 0.1 + 0.2, datetime(2018, 3, 11, 2, 30, 0, 123456)) for text in texts
    ]
    df = table(
        "t string, x double, at timestamp_ntz",
        [*rows, ("", NAN, None), ("€😀", 1e-300, None)],
    )
    path = str(tmp_path / "export")
    csv.write_csv(df.limit(1), path)
    csv.write_csv(df, path, compress=compress)
    assert_rows_equal(
        csv.read_export(spark, path, df.schema),
        [*rows, (None, None, None), ("??", 1e-300, None)],
    )

    exported_texts = []
    for part_file in (tmp_path / "export").glob("part-*"):
        with (gzip.open if compress else open)(
            part_file, "rt", encoding="latin-1", newline=""
        ) as csv_file:
            exported_texts += [record["t"] for record in plain_csv.DictReader(csv_file)]
    assert sorted(exported_texts) == sorted([*texts, "", "??"])


def test_restored_files_preserve_line_order_and_appear_in_inventory(
    spark, table, tmp_path
):
    lines = [
        (n * 5000, path, f"línea € {n}")
        for n in range(-3, 4)
        for path in ("a b/ñ.csv.gz", "_top")
    ]
    folder = tmp_path / "100% landing"
    archive_df = table(
        "line_id bigint, file_path string, line_text string", lines[::-1]
    )
    assert files.restore_files(archive_df, str(folder)) == 2
    expected = "".join(f"línea ? {n}\n" for n in range(-3, 4)).encode("latin-1")
    assert (
        (folder / "_top").read_bytes()
        == gzip.decompress((folder / "a b/ñ.csv.gz").read_bytes())
        == expected
    )

    write_file(folder / "a b/v1.0/deep/er/EMPTY", "")
    inventory_df = files.build_file_inventory(files.list_files(spark, str(folder)))
    assert_rows_equal(
        inventory_df,
        [
            ("", "_top", "", 1),
            ("a b", "ñ.csv.gz", ".gz", 1),
            ("a b", "v1.0/deep/er/EMPTY", "", 1),
        ],
    )


def test_restore_files_rejects_path_traversal(table, tmp_path):
    archive_df = table(
        "line_id bigint, file_path string, line_text string",
        [(1, "../escaped.csv", "x")],
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        files.restore_files(archive_df, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped.csv").exists()


@pytest.fixture
def landing(tmp_path):
    write_file(
        tmp_path / "people/a.csv", "DNI,n,tdoc\r\n007,1,x\r\n008,1,x,surplus\r\n"
    )
    write_file(tmp_path / "people/z/b.csv.gz", "TDOC,n\n01,2.5\n02\n")
    write_file(tmp_path / "cars/c.csv", 'n\n"1,5"\n')
    return tmp_path


def test_reads_folder_with_inferred_schema(spark, landing):
    folder = CsvFolder.read(spark, str(landing))
    people_df = folder.as_inferred(folder.inferred_types(), "people").drop("file_path")
    assert people_df.dtypes == [
        ("DNI", "string"),
        ("TDOC", "string"),
        ("n", "double"),
        ("tdoc_2", "string"),
    ]
    assert_rows_equal(
        people_df,
        [("007", None, 1.0, "x"), (None, "01", 2.5, None), (None, "02", None, None)],
    )
    assert_rows_equal(folder.surplus_lines(), [("people/a.csv", "008,1,x,surplus")])
    parsed = folder.parse({"n": "double", "DNI": "string"})
    assert_rows_equal(parsed.unreadable_cells, [("cars/c.csv", "n", "1,5", 1)])
    assert_rows_equal(parsed.surplus_lines, folder.surplus_lines())


def test_rejects_corrupt_files_without_aborting_validation(spark, tmp_path):
    write_file(
        tmp_path / "good.csv.gz", "n\n" + "".join(f"{n}\n" for n in range(50_000))
    )
    (tmp_path / "cut.csv.gz").write_bytes(
        (tmp_path / "good.csv.gz").read_bytes()[:-2000]
    )
    (tmp_path / "fake.csv.gz").write_text("not gzip at all")
    validation_df = CsvFolder.read(spark, str(tmp_path), allow_damage=True).check(["n"])
    expected = [
        ("good.csv.gz", [], True),
        ("cut.csv.gz", [], False),
        ("fake.csv.gz", ["n"], False),
    ]
    assert_rows_equal(
        validation_df.select("file_path", "missing_columns", "accepted"), expected
    )
    with pytest.raises(Exception, match=r"(cut|fake)\.csv\.gz"):
        CsvFolder.read(spark, str(tmp_path))


def test_raises_when_requested_file_is_missing_under_both_extensions(
    spark, table, landing
):
    requests_df = table(
        "requested_path string", [("cars/c.csv.gz",), ("cars/lost.csv",)]
    )
    with pytest.raises(FileNotFoundError, match=r"cars/lost\.csv"):
        CsvFolder.read(spark, str(landing)).serve(requests_df)


def test_file_split_across_partitions_has_one_header(spark, tmp_path):
    write_file(tmp_path / "big.csv", "n\n" + "".join(f"{n}\n" for n in range(3000)))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 2000}
    ), lower_hot_key_threshold(spark, 300):
        assert_rows_equal(
            CsvFolder.read(spark, str(tmp_path)).typed_table({"n": "int"}),
            [("big.csv", n) for n in range(3000)],
        )


def test_profile_is_written_next_to_last_file_and_ignored_on_rerun(spark, landing):
    initial_profile = profile_folder(spark, str(landing / "people")).collect()
    with open(landing / "people/z/b_summary.csv", encoding="latin-1") as csv_file:
        summary_rows = [
            (row["column_name"], row["top_1"]) for row in plain_csv.DictReader(csv_file)
        ]
        assert summary_rows == [(row.column_name, row.top_1) for row in initial_profile]
    assert (
        spark.read.parquet(
            *map(str, (landing / "people" / QUARANTINE_FOLDER).glob("part-*"))
        ).count()
        == 1
    )
    assert profile_folder(spark, str(landing / "people")).collect() == initial_profile


def test_profile_includes_only_selected_columns(spark, landing):
    profile_df = profile_folder(
        spark,
        str(landing / "people"),
        options=ProfileOptions(["n", "absent"], summary=False),
    )
    expected = [("n", 1, "1 (1)", None), ("absent", 3, "", None)]
    assert_rows_equal(
        profile_df.select("column_name", "n_nulls", "top_1", "top_value"), expected
    )


def test_writes_one_profile_per_delivery(spark, tmp_path):
    write_file(tmp_path / "cars/1/a.csv", "n,x\n1,2\n")
    write_file(tmp_path / "cars/1/deep/b.csv.gz", 'n\n"a,""ñ"""\n')
    write_file(tmp_path / "people/1/b.csv", "z\n1\n")
    write_file(tmp_path / "people/1/c.csv", "y\n")
    options = {"cars": ProfileOptions(["n"])}
    initial_profile_df = profile_deliveries(spark, str(tmp_path), options)
    summary_paths = ("cars/1/deep/b_summary.csv", "people/1/c_summary.csv")
    summaries = [
        pd.read_csv(tmp_path / path, encoding="latin-1") for path in summary_paths
    ]
    assert [
        (list(summary.column_name), list(summary.n_rows)) for summary in summaries
    ] == [(["n"], [2]), (["y", "z"], [1, 1])]
    assert summaries[0].top_2[0] == 'a,"ñ" (1)'
    assert_rows_equal(
        profile_deliveries(spark, str(tmp_path), options), initial_profile_df
    )


def test_folder_without_data_files_has_empty_profile(spark, tmp_path):
    write_file(tmp_path / "readme.txt", "nothing here")
    assert profile_folder(spark, str(tmp_path)).collect() == []


def test_reads_only_latest_snapshot_within_lookback_window(spark, table, tmp_path):
    snapshots_df = table(
        "x int, periodo int", [(1, 201805), (2, 201807), (3, 201810), (4, 201812)]
    )
    snapshots.write_snapshots(snapshots_df, str(tmp_path))
    latest_df = snapshots.read_latest_snapshot(spark, str(tmp_path), 201811)
    assert_rows_equal(latest_df, [(3, 201810)])
    assert all("periodo=201810" in path for path in latest_df.inputFiles())
    assert_rows_equal(
        snapshots.filter_latest_snapshot(snapshots_df, 201905), [(4, 201812)]
    )
    with pytest.raises(snapshots.NoRecentSnapshotError, match="201901 to 201906"):
        snapshots.read_latest_snapshot(spark, str(tmp_path), 201906)


def test_resolves_datasets_by_name_and_enforces_schema(spark, table, tmp_path):
    write_file(tmp_path / "list.csv.gz", "ID_ASEGURADO ,PLACA,NOTA\n5,007,x\nND,,y\n")
    datasets = Datasets(spark, str(tmp_path))
    for name in ("list", "list.csv"):
        assert_rows_equal(
            datasets.read(name, {"id_asegurado": "bigint", "placa": "string"}),
            [(5, "007", "x"), (None, None, "y")],
        )
    table("x int", [(1,)]).createOrReplaceTempView("in_the_catalog")
    assert datasets.read("in_the_catalog", {"x": "bigint"}).dtypes == [("x", "bigint")]
    with pytest.raises(MissingColumnsError, match="cuc"):
        datasets.read("list", {"cuc": "string"})
    with pytest.raises(FileNotFoundError, match="absent"):
        datasets.read("absent")


def test_generates_missing_csv_row_ids_in_file_order(spark, tmp_path):
    for name, numbers in {"a": range(1, 100), "b": range(100, 3000)}.items():
        write_file(
            tmp_path / f"parts.csv/{name}.csv",
            "N\n" + "".join(f"{n}\n" for n in numbers),
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        numbered_df = Datasets(spark, str(tmp_path)).read(
            "parts", {"row_id": "bigint", "n": "int"}
        )
    assert_rows_equal(numbered_df, [(n, n) for n in range(1, 3000)])


def test_read_latest_supports_month_placeholder_in_path(spark, tmp_path):
    for month, extension in {201805: ".csv", 201809: ".csv.gz", 201812: ".csv"}.items():
        write_file(
            tmp_path / f"{month}/scores_{month}{extension}", f"PROB\n0.{month}\n"
        )
    datasets = Datasets(spark, str(tmp_path))
    schema = {"periodo": "int", "prob": "double"}
    assert_rows_equal(
        datasets.read_latest("{month}/scores_{month}", schema, 201811),
        [(0.201809, 201809)],
    )
    with pytest.raises(snapshots.NoRecentSnapshotError):
        datasets.read_latest("{month}/scores_{month}", schema, 201804)


@pytest.mark.parametrize("write", [csv.write_csv, workspace.store])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = write_file(tmp_path / "notes.txt", "keep me")
    for path in (str(tmp_path), unrelated_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_inferred_types_and_non_null_counts_match_sql(spark, odd_folder):
    expected_sql = f"SELECT inferred_type, n_values FROM ({files_sql.INFER_CSV_TYPES}) WHERE folder = 'personas'"
    typed_df = read_csv_inferred(spark, odd_folder).drop("file_path")
    counts = typed_df.toPandas().count()
    assert_rows_equal(
        [(dtype, int(counts[name])) for name, dtype in typed_df.dtypes],
        connect_duckdb(odd_folder).execute(expected_sql).fetchall(),
    )


def test_part_files_read_in_name_order_preserve_sort_order(spark, tmp_path):
    with lower_hot_key_threshold(spark, 100):
        workspace.store(
            SeriesWindow(
                spark.range(1000).selectExpr("hash(id) AS x"), (), "x"
            ).numbered("place"),
            str(tmp_path / "sorted"),
        )
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    assert len(part_files) > 5
    assert [
        row_number
        for path in part_files
        for row_number in pq.read_table(path)["place"].to_pylist()
    ] == list(range(1, 1001))


def test_temporary_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), workspace.temporary_materializer(
        spark, "doomed"
    ) as materialize:
        path, *_ = materialize(spark.range(3)).inputFiles()
        raise InterruptedError
    assert not storage.exists(spark, path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
