"""Tests for the contact directory and company document export. All names, numbers and addresses are synthetic."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from firmlake.plans.directories import (
    clean_email,
    clean_phone,
    company_contact_directory,
    company_documents_export,
)
from firmlake.register import COMPANIES, ESTABLISHMENTS, PARTNERS
from firmlake.sources.tables import GOLD
from tests.support import (
    company,
    establishment,
    evaluate,
    person_partner_row,
    collect_sorted_rows,
    write_extract,
)


def test_clean_phone_requires_area_code_and_non_placeholder_number(spark):
    numbers = {
        "3456-7890": "1134567890",
        "9 8765 4321": "11987654321",
        "00000001": "1100000001",
    }
    numbers |= dict.fromkeys(
        ["9999-9999", "000000000", "3456789", "3456789012", "٣٤٥٦٧٨٩٠", "", None]
    )
    assert evaluate(spark, clean_phone(F.lit("(11)"), "text"), numbers) == numbers
    area_codes = {"21": "2134567890"} | dict.fromkeys(["021", "2", "", None])
    assert (
        evaluate(spark, clean_phone("text", F.lit("34567890")), area_codes)
        == area_codes
    )


def test_clean_email_requires_local_part_and_dotted_domain(spark):
    emails = {" JOÃO@Loja.Example ": "joÃo@loja.example", "a@.": "a@."}
    emails |= dict.fromkeys(
        ["@loja.example", "a.b@example", "a@b@c.example", "a b@c.example", "", None]
    )
    assert evaluate(spark, clean_email("text"), emails) == emails


def test_preferred_contact_is_ranked_by_exclusivity_then_frequency_then_value(
    spark, tmp_path, lake
):
    emails = ["books@x.example"] * 3 + ["z@x.example", "Z@x.example", "a@x.example"]
    branches = [
        establishment("1", cnpj_ordem=f"{i:04d}", email=email)
        for i, email in enumerate(emails)
    ]
    shop = establishment(
        "2",
        email="books@x.example",
        ddd1="11",
        telefone1="34567891",
        ddd2="11",
        telefone2="34567890",
    )
    closed = establishment("3", email="z@x.example", st_cadastral="08")
    extract = write_extract(
        spark,
        tmp_path / "extract",
        {ESTABLISHMENTS: [*branches, *[branches[-1]] * 3, shop, closed]},
    )
    expected = [
        ("1", "email", "a@x.example", 1, 1, False),
        ("1", "email", "books@x.example", 3, 2, False),
        ("1", "email", "z@x.example", 2, 1, True),
        ("2", "email", "books@x.example", 1, 2, True),
        ("2", "phone", "1134567890", 1, 1, True),
        ("2", "phone", "1134567891", 1, 1, False),
    ]
    assert (
        collect_sorted_rows(company_contact_directory(spark, extract.folder, lake.root))
        == expected
    )
    assert (
        collect_sorted_rows(spark.read.parquet(lake.path(GOLD, "company_contacts")))
        == expected
    )


def test_documents_are_complete_sorted_and_preserve_text(spark, tmp_path, lake):
    name = ' AÇÚCAR "A" \\ B\n'
    branches = [establishment("01", cnpj_ordem=f"{i:04d}") for i in range(3000, 0, -1)]
    tables = {
        COMPANIES: [
            company("01", razao_social=name),
            company("1", capital_social="N/D"),
        ],
        ESTABLISHMENTS: [
            *branches,
            establishment("01", dt_st_cadastral="20200101", nome=""),
            establishment("9"),
        ],
        PARTNERS: [
            person_partner_row("01", partner, None)
            for partner in ("É", "Z", "", None, "Z")
        ]
        + [person_partner_row("9", "Z", None)],
    }
    result_df = company_documents_export(
        spark, write_extract(spark, tmp_path / "extract", tables).folder, lake.root
    )
    files = Path(lake.path(GOLD, "company_documents")).glob("part-*.json")
    lines = [line for file in files for line in file.read_text("utf-8").splitlines()]
    large_doc, minimal_doc = sorted(
        map(json.loads, lines), key=lambda document: document["cnpj"]
    )

    assert (
        large_doc["razao_social"]
        == result_df.filter("cnpj = '01'").first().razao_social
        == name
    )
    assert [branch["cnpj_ordem"] for branch in large_doc["establishments"]] == [
        f"{i:04d}" for i in range(1, 3001)
    ]
    assert [branch["nome"] for branch in large_doc["establishments"][:2]] == ["", None]
    assert [partner["nome_socio"] for partner in large_doc["partners"]] == [
        None,
        "",
        "Z",
        "É",
    ]
    assert (
        minimal_doc["capital_social"],
        minimal_doc["establishments"],
        minimal_doc["partners"],
    ) == (None, [], [])


def test_documents_handle_duplicate_rows_null_keys_and_blank_partners(
    spark, tmp_path, lake
):
    blank_partner = dict.fromkeys(PARTNERS.columns) | {"cnpj": "2"}
    tables = {
        COMPANIES: [
            company("1"),
            company("1", razao_social="Z"),
            company("2", capital_social="-0,00"),
            company(None),
        ],
        ESTABLISHMENTS: [
            establishment("1"),
            establishment("1", cnpj_ordem=None),
            establishment(None),
        ],
        PARTNERS: [
            person_partner_row("1", "ANA", None),
            person_partner_row("1", "BIA", None),
            person_partner_row(None, "ANA", None),
            blank_partner,
        ],
    }
    extract = write_extract(
        spark, tmp_path / "extract", {spec: rows * 2 for spec, rows in tables.items()}
    )
    fields = (
        "cnpj",
        "razao_social",
        "string(capital_social)",
        "establishments.cnpj_ordem",
        "partners.nome_socio",
    )
    assert collect_sorted_rows(
        company_documents_export(spark, extract.folder, lake.root).selectExpr(*fields)
    ) == [
        (None, "FIRMA None", "1000.0", [], []),
        ("1", "FIRMA 1", "1000.0", [None, "0001"], ["ANA", "BIA"]),
        ("2", "FIRMA 2", "-0.0", [], [None]),
    ]


def test_empty_extract_overwrites_previous_output(spark, tmp_path, small_dir, lake):
    empty_dir = write_extract(spark, tmp_path / "extract", {}).folder
    for job in (company_contact_directory, company_documents_export):
        assert not job(spark, small_dir, lake.root).isEmpty()
        assert job(spark, empty_dir, lake.root).isEmpty()
