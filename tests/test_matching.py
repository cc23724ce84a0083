"""Tests for fuzzy matching against a brute-force pairwise comparison. All names and masked numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from firmlake.matching.company_names import find_similar_companies, find_similar_names
from firmlake.matching.people import partner_identity_resolution, resolve_people
from firmlake.operators.buckets import find_shared_buckets
from firmlake.register import PARTNERS
from firmlake.sources import scratch
from tests.support import (
    assert_same_rows,
    company,
    make_df,
    person_partner_row,
    run_query,
    silver_companies,
)


def similarity(left: str, right: str) -> float:
    a, b = (
        {name[start : start + 3] for start in range(len(name) - 2)}
        for name in (left, right)
    )
    return len(a & b) / len(a | b) if a and b else 0.0


def make_name_variants(count: int) -> list[str]:
    """Generate long names with a shared prefix, each with variants above and below the similarity threshold."""
    rng, names = random.Random(7), set()
    for _ in range(count):
        name = (
            "COMÉRCIO DE ALIMENTOS "
            + "".join(rng.choices("ABCDEFGHIJ", k=rng.randint(4, 12)))
            + " LTDA"
        )
        typo_index = rng.randrange(len(name))
        names |= {
            name,
            f"{name} ME",
            f"{name} EIRELI ME",
            name[:typo_index] + "X" + name[typo_index + 1 :],
        }
    return sorted(names)


def test_similar_names_have_no_false_positives_and_high_recall(spark):
    names = make_name_variants(60)
    expected = {
        pair: similarity(*pair)
        for pair in combinations(names, 2)
        if similarity(*pair) >= 0.8
    }
    names_df = make_df(spark, "name string", [(name,) for name in names])
    actual = find_similar_names(names_df).collect()
    assert all(expected[row[:2]] == pytest.approx(row.similarity) for row in actual)
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 100

    split_bucket_matches = find_similar_names(names_df, crowded_bucket=1).collect()
    assert_same_rows(split_bucket_matches, actual)


def test_name_matching_scratch_tables_stay_under_twice_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    names_df = spark.range(20_000).selectExpr("md5(string(id)) AS name")
    assert find_similar_names(names_df).isEmpty()
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * 32 * 20_000
    )


def test_small_buckets_stay_intact_and_skewed_bucket_is_split_across_partitions(spark):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id",
        "array(xxhash64('all'), xxhash64('three', id div 3), xxhash64('alone', id)) AS buckets",
    )
    actual = (
        find_shared_buckets(df, 20_000_000, crowded_bucket=3)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    small_buckets = sorted(
        sorted(member.id for member in row.members) for row in actual if not row.crowded
    )
    assert small_buckets == [
        [start, start + 1, start + 2] for start in range(0, 3000, 3)
    ]

    skewed_rows = [row for row in actual if row.crowded]
    assert sorted(row.members for row in skewed_rows) == [
        [(number,)] for number in range(3000)
    ]
    assert len({row.bucket for row in skewed_rows}) == 1
    assert max(Counter(row.task for row in skewed_rows).values()) < 3000 / 2


def test_pairs_all_companies_with_identical_names(spark):
    names = [
        "Padaria  São João ",
        *["PADARIA SÃO JOÃO"] * 3,
        "PADARIA SÃO JOÃO.",
        "PADARIA SAO JOAO",
    ]
    names += [
        "AB",
        "ab",
        " ",
        "",
        "abc",
        "ABC",
        "😀😁😂",
        "😀😁😂",
        "X" * 2000,
        "XXX",
        "A\nB",
        "a\nb",
    ]
    normalised = {
        f"{n:02d}": re.sub(" +", " ", name.upper().strip(" "))
        for n, name in enumerate(names)
    }
    pairs = [
        (a, b, similarity(normalised[a], normalised[b]))
        for a, b in combinations(normalised, 2)
    ]
    raw_rows = [
        company(cnpj, razao_social=name)
        for cnpj, name in zip(normalised, names, strict=True)
    ]
    actual = find_similar_companies(silver_companies(spark, raw_rows * 2)).collect()
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= 0.8])


def test_resolve_people_merges_matches_and_keeps_ambiguous_records_separate(spark):
    people = [
        [
            ("JOÃO CARLOS DA SILVA", "***123456**", "4"),
            ("Joao Carlos Silva ", "***123456**", "5"),
            ("JOAO C. SILVA", "***123456", None),
            ("JOAO CARLOS SYLVA", "***123456**", "4"),
        ],
        [("JOÃO CARLOS DA SILVA", "***654321**", "4")],
        [
            ("MARIA SOUZA", "***123456**", "4"),
            ("MARIA SOUZA", None, "4"),
            ("MARIA DE SOUZA", "***000000**", "4"),
        ],
        [("ANA PAULA LIMA", "***111222**", "3")],
        [("ANA PATRICIA LIMA", "***111222**", "3")],
        [("ANA P LIMA", "***111222**", "3")],
        [("RUI ALBERTO COSTA", "***333444**", "2")],
        [("RUI A COSTA", "***333444**", "8")],
        [(None, "***123456**", "4")],
        [(None, None, None)],
    ]
    partners = [
        person_partner_row("1", name, cpf, faixa_etaria=age_band)
        for records in people
        for name, cpf, age_band in records
    ]
    records_by_person = defaultdict(set)
    for row in resolve_people(make_df(spark, PARTNERS.schema, partners * 2)).collect():
        records_by_person[row.person_id].add((row.nome_socio, row.cnpj_cpf_socio))
    assert set(map(frozenset, records_by_person.values())) == {
        frozenset(record[:2] for record in records) for records in people
    }


def test_each_individual_partner_record_is_resolved_exactly_once(
    spark, odd_dir, odd_db
):
    expected_sql = "SELECT nome_socio, cnpj_cpf_socio, count(*) FROM socios WHERE identificador_socio = '2' GROUP BY ALL"
    actual = partner_identity_resolution(spark, odd_dir).collect()
    assert_same_rows(
        [(*row[:2], row.partner_rows) for row in actual],
        run_query(odd_db, expected_sql),
    )
    assert all(row.person_id for row in actual)


def test_name_variants_merge_when_many_names_share_masked_cpf(spark):
    variants = ["JOAO CARLOS SILVA", "JOAO C SILVA", "JOAO CARLOS SYLVA"]
    unrelated_names = [f"PESSOA{number} NUMERO{number}" for number in range(600)]
    partners = [
        person_partner_row("1", name, "***123456**")
        for name in variants + unrelated_names
    ]
    result_df = resolve_people(make_df(spark, PARTNERS.schema, partners)).filter(
        "nome_socio LIKE 'JOAO%'"
    )
    assert result_df.select("person_name", "variants").distinct().collect() == [
        ("JOAO CARLOS SYLVA", 3)
    ]
