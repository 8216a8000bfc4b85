"""Queries that read, validate and profile CSV deliveries, and export tables to files.

Deliveries are archived in the ``landing_lines`` table, one row per line. Queries restore them to files before reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.operators.joins import union_by_name
from riskframe.operators.series import SeriesWindow
from riskframe.plans.folder_profile import (
    ProfileOptions,
    profile_deliveries,
    profile_folder,
)
from riskframe.plans.schemas import VEHICLE_DETAILS
from riskframe.plans.terms import TERM_KEY
from riskframe.sources import csv, files
from riskframe.sources.csv_folder import CsvFolder
from riskframe.sources.datasets import read_table
from riskframe.workspace import generate_folder_path, store

_VEHICLE_FOLDER = "parque"
_PERSON_FOLDER = "personas"
_VEHICLE_HEADERS = {
    name.upper(): data_type for name, data_type in VEHICLE_DETAILS.items()
}
_PROFILE_OPTIONS = {
    _VEHICLE_FOLDER: ProfileOptions(["PLACA", "MOTOR", "COLOR1"]),
    _PERSON_FOLDER: ProfileOptions(["CUC", "DOCUMENTO"], summary=False),
}
_DIALECTS = {
    "semicolon": csv.Dialect(";", decimal=","),
    "pipe": csv.Dialect("|", encoding=csv.UTF_8),
}


def _prepare_landing_folder(spark: SparkSession, sf_dir: str) -> str:
    folder = generate_folder_path(spark, "landing")
    files.restore_files(read_table(spark, sf_dir, "landing_lines"), folder)
    for subfolder in (_VEHICLE_FOLDER, _PERSON_FOLDER):
        storage.make_folder(spark, storage.join(folder, subfolder))
    return folder


def _load_deliveries(
    spark: SparkSession, sf_dir: str, subfolder: str, allow_damage: bool = False
) -> CsvFolder:
    """Load the CSV files in one top-level folder and quarantine lines with extra fields."""
    deliveries = CsvFolder.read(
        spark,
        _prepare_landing_folder(spark, sf_dir),
        subfolder,
        allow_damage=allow_damage,
    )
    store(deliveries.surplus_lines(), generate_folder_path(spark, "surplus-lines"))
    return deliveries


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files under each landing folder, with their final extension and the file count per extension."""
    return files.build_file_inventory(
        files.list_files(spark, _prepare_landing_folder(spark, sf_dir))
    )


def check_csv_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each vehicle file has the 13 required columns and no lines with extra fields."""
    return _load_deliveries(spark, sf_dir, _VEHICLE_FOLDER, allow_damage=True).check(
        list(_VEHICLE_HEADERS)
    )


def read_csv_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the vehicle files into one typed table. Unparseable numbers become null and are written to a report."""
    parsed = CsvFolder.read(
        spark, _prepare_landing_folder(spark, sf_dir), _VEHICLE_FOLDER
    ).parse(_VEHICLE_HEADERS)
    store(parsed.surplus_lines, generate_folder_path(spark, "surplus-lines"))
    store(parsed.unreadable_cells, generate_folder_path(spark, "unreadable-numbers"))
    return parsed.typed_table.toDF("file_path", *VEHICLE_DETAILS)


def union_csv_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the person files, whose headers differ, by exact header name, keeping all columns as strings."""
    headers = {
        "id_persona": "ID_PERSONA",
        "cuc": "CUC",
        "tdoc_upper": "TDOC",
        "tdoc_lower": "tdoc",
        "documento": "DOCUMENTO",
        "dni": "dni",
        "ubigeo": "UBIGEO",
        "ingreso": "INGRESO",
        "ruc": "RUC",
    }
    return _load_deliveries(spark, sf_dir, _PERSON_FOLDER).text_table(headers)


def infer_csv_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each landing folder's column types from all records and save them for downstream readers.

    ``CsvFolder.as_inferred`` reads a folder with these types.
    """
    inferred_types = CsvFolder.read(
        spark, _prepare_landing_folder(spark, sf_dir)
    ).inferred_types()
    return store(inferred_types, generate_folder_path(spark, "inferred-types"))


def read_csv_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all columns of the person files into one table with inferred types; identifiers remain strings."""
    deliveries = _load_deliveries(spark, sf_dir, _PERSON_FOLDER)
    return deliveries.as_inferred(deliveries.inferred_types(), _PERSON_FOLDER)


def read_csv_either_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request each delivery as both .csv and .csv.gz, and return the file each path resolves to."""
    deliveries = CsvFolder.read(spark, _prepare_landing_folder(spark, sf_dir))
    stems = deliveries.headers.select(
        F.regexp_replace("file_path", r"\.csv(\.gz)?\z", "").alias("stem")
    ).distinct()
    requested_paths = F.array(
        *[F.concat("stem", F.lit(ext)) for ext in (csv.PLAIN_ENDING, csv.GZIP_ENDING)]
    )
    return deliveries.serve(
        stems.select(F.explode(requested_paths).alias("requested_path"))
    )


def profile_csv_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the columns across all vehicle files and write the profile alongside the files."""
    return profile_folder(
        spark, storage.join(_prepare_landing_folder(spark, sf_dir), _VEHICLE_FOLDER)
    ).drop("dtype", "tipo")


def profile_each_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile key columns per delivery to detect bad deliveries, and write each profile to its delivery folder."""
    return profile_deliveries(
        spark, _prepare_landing_folder(spark, sf_dir), _PROFILE_OPTIONS
    )


def exchange_csv_dialects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the vehicle registry as semicolon-delimited CSV with decimal commas and as pipe-delimited UTF-8."""
    vehicles = read_table(spark, sf_dir, "vehicles")
    folder = generate_folder_path(spark, "dialects")
    round_trip_dfs = []
    for name, dialect in _DIALECTS.items():
        path = storage.join(folder, name + csv.PLAIN_ENDING)
        csv.write_csv(vehicles, path, dialect, compress=False)
        df = csv.read_export(
            spark, path, vehicles.schema, dialect, with_text=["longitud"]
        )
        round_trip_dfs.append(df.select(F.lit(name).alias("dialect"), "*"))
    return union_by_name(round_trip_dfs)


def export_csv_latin1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the full policy table as gzipped Latin-1 CSV and read back representative columns of each type."""
    policies = read_table(spark, sf_dir, "policies", spread_by="row_id")
    path = storage.join(
        generate_folder_path(spark, "export"), "policies" + csv.GZIP_ENDING
    )
    csv.write_csv(policies, path)
    string_columns = ("grado_instruccion", "descrip", "revisdes")
    return csv.read_export(spark, path, policies.schema).select(
        "row_id",
        *TERM_KEY,
        "prima_emitida",
        "prob_f",
        *string_columns,
        "ingreso_ruc_principal_24",
        "loaded_at",
    )


def export_sorted_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full policy table sorted by customer, plate and month, and return each row's sort position."""
    sorted_policies = SeriesWindow(
        read_table(spark, sf_dir, "policies"), (), [*TERM_KEY, "row_id"]
    ).numbered("sort_no")
    return store(sorted_policies, generate_folder_path(spark, "sorted-panel")).select(
        "row_id", "sort_no", *TERM_KEY
    )
