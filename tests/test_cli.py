"""Tests for the CLI, run in the shared test Spark session."""

import pytest
from pyspark.errors import AnalysisException

from firmlake.cli import main
from firmlake.jobs import JOBS
from firmlake.plans.marts import BY_MUNICIPALITY, BY_STATE
from firmlake.register import ESTABLISHMENTS, MUNICIPALITIES
from firmlake.sources.tables import BRONZE, GOLD, SILVER, read_lake_table, read_table
from tests.support import (
    establishment,
    collect_sorted_rows,
    write_delivery_file,
    write_extract,
)


@pytest.fixture
def delivery(tmp_path):
    write_delivery_file(
        tmp_path / "delivery" / "K0.ESTABELE",
        [establishment(), establishment("2", uf="EX")],
    )
    return str(tmp_path / "delivery")


def test_stages_run_individually_and_job_reads_bronze_output(
    spark, delivery, lake, tmp_path
):
    main(["land", delivery, lake.root, "--only", ESTABLISHMENTS.name])
    main(["refine", lake.root, "--only", ESTABLISHMENTS.name])
    main(["publish", lake.root, "--only", BY_STATE.name])
    assert collect_sorted_rows(read_lake_table(spark, lake, GOLD, BY_STATE.name)) == [
        ("SP", 1)
    ]

    report_path = str(tmp_path / "report")
    main(
        [
            "job",
            "landed_states_by_frequency",
            lake.path(BRONZE),
            "--output",
            report_path,
        ]
    )
    assert collect_sorted_rows(read_table(spark, report_path)) == [("EX", 1), ("SP", 1)]


def test_report_does_not_overwrite_existing_directory(spark, small_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        main(
            ["job", "landed_states_by_frequency", small_dir, "--output", str(tmp_path)]
        )
    assert (tmp_path / "notes.txt").exists()


def test_failed_run_propagates_exception(spark, delivery, lake):
    with pytest.raises(FileNotFoundError, match="empresas"):
        main(["run", delivery, lake.root])


def test_job_writes_table_to_given_lake_root(spark, small_dir, lake, capsys):
    main(["job", "silver_countries", small_dir, "--root", lake.root])
    assert "cod_pais" in capsys.readouterr().out
    assert not read_lake_table(spark, lake, SILVER, "paises").isEmpty()
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["job", "orphan_codes", small_dir, "--root", lake.root])


def test_job_accepts_named_parameters(spark, small_dir, tmp_path):
    report_path = str(tmp_path / "report")
    job_args = ["--set", "first_month=2024-03-01", "--set", "months=2"]
    main(
        [
            "job",
            "month_end_active_counts",
            small_dir,
            *job_args,
            "--output",
            report_path,
        ]
    )
    assert collect_sorted_rows(
        read_table(spark, report_path).select("ano_mes").distinct()
    ) == [("2024-03",), ("2024-04",)]
    with pytest.raises(SystemExit, match="first_month, months"):
        main(["job", "month_end_active_counts", small_dir, "--set", "year=2024"])


def test_stream_processes_available_files_and_terminates(
    spark, delivery, lake, tmp_path
):
    lookup_extract = write_extract(
        spark,
        tmp_path / "extract",
        {MUNICIPALITIES: [{"cod_municipio": "0001", "descricao": "UM"}]},
    )
    main(["stream", "arriving_files", delivery, lookup_extract.folder, lake.root])
    assert collect_sorted_rows(
        read_lake_table(spark, lake, GOLD, BY_MUNICIPALITY.name)
    ) == [("SP", "0001", "UM", 1)]


def test_compare_reports_differences_between_extracts(spark, tmp_path):
    old = write_extract(spark, tmp_path / "old", {ESTABLISHMENTS: [establishment()]})
    new = write_extract(
        spark, tmp_path / "new", {ESTABLISHMENTS: [establishment(uf="RJ")]}
    )
    main(["compare", old.folder, new.folder, "--output", str(tmp_path / "report")])
    assert collect_sorted_rows(read_table(spark, str(tmp_path / "report"))) == [
        ("00000001", "0001", "changed", "uf")
    ]


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)
