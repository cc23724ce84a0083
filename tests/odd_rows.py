"""Generate an extract with edge-case rows. All names, numbers and malformed lines are synthetic test data.

Values are sampled from short lists, so duplicates, ties and edge cases coincide far more often than in real data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmlake.changes.updates import UPDATES
from firmlake.register import LOOKUP_TABLES, COMPANIES, ESTABLISHMENTS, PARTNERS
from firmlake.sources.archive import LOOKUP_LINES_TABLE, RECORD_LINES_TABLE
from tests.support import (
    company,
    encode_delivery_line,
    establishment,
    ownership_row,
    person_partner_row,
)

CNPJS = [f"{number:08d}" for number in range(1, 41)]
ACTIVITY_CODES = ["0111301", "0111302", "0112100", "4711301", "4711302", "5611201"]
VALID_DATES = [
    "19000101",
    "20120229",
    "20130228",
    "20130301",
    "20160229",
    "20170228",
    "20181231",
    "20230615",
    "20310101",
]
BAD_DATES = [
    None,
    "",
    "0",
    "00000000",
    "20190229",
    "2005-01-03",
    "18991231",
    "15821010",
    "20100104\n",
    " 20100104",
]
NAMES = [
    "PADARIA SÃO JOÃO",
    "Padaria  São João ",
    "PADARIA SAO JOAO",
    "AÇÚCAR UNIÃO LTDA",
    "AÇÚCAR UNIÃO LTDA.",
]
BAD_NAMES = [
    None,
    "",
    "  ",
    "AB",
    "ﬁ ß İ",
    "￮",
    "😀 LOJA",
    'LOJA";"02',
    'A";"',
    "LINHA\nDUPLA",
    "X" * 2000,
]
MOJIBAKE_NAMES = [name.encode().decode("latin-1") for name in NAMES]

# Companies with a single establishment, all founded by the same person.
SUCCESSION_CNPJS = [f"{number:08d}" for number in range(101, 141)]

# Maps each column to (typical values, edge-case values).
ESTABLISHMENT_VALUES = {
    "cnpj": (CNPJS, ["", "1", "0000001A", "٠٠٠٠٠٠٠١"]),
    "cnpj_ordem": (["0001", "0002", "0003"], ["1", ""]),
    "cnpj_verificador": (["36", "17", "06"], ["6", "AB", "36\n"]),
    "identificador_mtz_fil": (["1", "2", "2"], [None, "3", " 1"]),
    "nome": (NAMES, BAD_NAMES + MOJIBAKE_NAMES),
    "st_cadastral": (
        ["02", "02", "02", "08", "08", "04", "03", "01"],
        [None, "2", " 02", "AT", "05", "00", "02\n", "٠٢"],
    ),
    "dt_st_cadastral": (VALID_DATES, BAD_DATES),
    "cod_motivo": (["00", "01", "0001"], [None, "", "1"]),
    "cod_pais": ([None], ["0001", "", "999"]),
    "dt_inicio": (VALID_DATES, BAD_DATES),
    "cod_cnaes": (ACTIVITY_CODES, [None, "", "1", "111301", " 0111301", "😀😁😂"]),
    "cod_cnaes2": (
        [None, "0111302,4711301", ",".join(ACTIVITY_CODES), "5611201,4711302,0112100"],
        ["", " ", ",,", " 0111301 , ,0111301,", "4711301\t,1"],
    ),
    "logradouro": (
        ["RUA UM", " rua   um ", "PRAÇA DOIS", "praça dois"],
        [None, "", "  ", "PRACA DOIS", "RUA\tUM"],
    ),
    "numero": (["1", " 1", "10"], [None, "", "S/N", " sn ", "01"]),
    "cep": (["01001000", "01001001", "20040002"], [None, "1001000", "00000000"]),
    "uf": (["SP", "SP", "RJ", "sp", "Rj", "AC", "TO"], [None, "", "EX", "SP ", "XX"]),
    "cod_municipio": (
        ["0001", "0002", "0169"],
        [None, "", "169", " 0169", "X", "99999999999"],
    ),
    "ddd1": (["11"], [None, "1"]),
    "telefone1": (["55550000", "55550001"], [None, "155550000"]),
    "email": (
        ["livros@example.com", " LIVROS@example.com ", None],
        ["", "sem email", "@"],
    ),
    "dt_st_especial": ([None], [*BAD_DATES, "20200101", "00010101"]),
}
COMPANY_VALUES = {
    "cnpj": (CNPJS[:35], ["", "1", "99999999"]),
    "razao_social": (NAMES, BAD_NAMES),
    "cod_natureza_juridica": (["2062", "0001"], [None, "206", "20620", "2062\n"]),
    "cod_qualificacao": (["49", "0001"], [None, ""]),
    "capital_social": (
        [
            "1000,50",
            "0,00",
            "5000,00",
            "7",
            " 0012,5 ",
            "1e3",
            "-3,25",
            ",5",
            "1000.50",
        ],
        [None, "", "1.000,50", "N/D", "NaN", "Infinity", "1d", "1e999", "0x10"],
    ),
    "porte_empresa": (["01", "03", None], ["", "1"]),
}
PARTNER_VALUES = {
    "cod_qualificacao": (["49", "22", "0001"], [None, ""]),
    "dt_entrada": (VALID_DATES, BAD_DATES),
    "cod_pais": ([None, "0001", "0002"], ["", "999"]),
    "representante_legal": (["***000000**", "***000000**", "***111222**"], [None, ""]),
    "nome_representante": ([None, "RUI COSTA", "rui costa"], [""]),
    "faixa_etaria": (["2", "4", "5", "9"], [None, "0", "X"]),
}


def write_edge_case_extract(sample_dir: Path, target_dir: Path, seed: int = 1) -> str:
    """Copy the extract in ``sample_dir`` to ``target_dir`` with edge-case rows mixed into every table."""
    rng = random.Random(seed)
    extra_rows = {
        ESTABLISHMENTS.name: [_make_establishment(rng) for _ in range(700)]
        + _make_succession_rows(rng),
        COMPANIES.name: [
            company(**_sample_values(rng, COMPANY_VALUES)) for _ in range(70)
        ],
        PARTNERS.name: _make_partners(rng)
        + [
            person_partner_row(cnpj, "EVA REIS", "***246810**")
            for cnpj in SUCCESSION_CNPJS
        ],
        UPDATES: _make_updates(rng),
        **{spec.name: _make_lookup_rows(rng, spec.key) for spec in LOOKUP_TABLES},
    }
    extra_rows = {
        name: rows + rng.choices(rows, k=len(rows) // 8)
        for name, rows in extra_rows.items()
    }
    extra_rows |= {
        RECORD_LINES_TABLE: _make_record_lines(rng),
        LOOKUP_LINES_TABLE: _make_lookup_lines(),
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(
            combined.take(rng.sample(range(len(combined)), len(combined))),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _sample_values(rng: random.Random, choices: dict[str, tuple[list, list]]) -> dict:
    return {
        column: rng.choice(edge_cases if rng.random() < 0.08 else typical)
        for column, (typical, edge_cases) in choices.items()
    }


def _make_establishment(rng: random.Random) -> dict:
    return establishment(**_sample_values(rng, ESTABLISHMENT_VALUES))


def _make_succession_rows(rng: random.Random) -> list[dict]:
    """Generate establishments with opening and closing dates 0, 1, 365 and 366 days apart."""
    dates = ["20120229", "20130228", "20130301", "20160229", "20170228"]
    lifecycles = (
        (rng.choice(["02", "04", "08"]), *rng.choices(dates, k=2))
        for _ in SUCCESSION_CNPJS
    )
    return [
        establishment(
            cnpj, st_cadastral=status, dt_inicio=start_date, dt_st_cadastral=status_date
        )
        for cnpj, (status, start_date, status_date) in zip(
            SUCCESSION_CNPJS, lifecycles, strict=True
        )
    ]


def _make_lookup_rows(rng: random.Random, key: str) -> list[dict]:
    codes = [*ACTIVITY_CODES[:4], "0001", "0001", "0002", "0169", "169", "", " 1"]
    return [
        {key: code, "descricao": rng.choice([None, "açúcar câmbio", "Óleo", " pêlo û"])}
        for code in codes
    ]


def _make_partners(rng: random.Random) -> list[dict]:
    names = ["ANA LIMA", "Ana Lima", "JOÃO SÁ", None]
    tax_ids = ["***123456**", "***654321**", "", None]
    rows = [ownership_row(*rng.choices(CNPJS, k=2)) for _ in range(48)]
    rows += [
        ownership_row(CNPJS[0], CNPJS[0]),
        ownership_row("0000001", CNPJS[1]),
        ownership_row("77777777", ""),
        ownership_row("77777777", "1"),
    ]
    for partner_type in ["2"] * 30 + ["3"] * 20 + [None, "4"]:
        rows.append(
            person_partner_row(
                rng.choice(CNPJS),
                rng.choice(names),
                rng.choice(tax_ids),
                identificador_socio=partner_type,
            )
        )
    return [row | _sample_values(rng, PARTNER_VALUES) for row in rows]


def _make_updates(rng: random.Random) -> list[dict]:
    """Generate updates on, just before and just after session, day, month and alert boundaries."""
    rows = []
    for update_id in rng.sample(range(-50, 450), 500):
        changed_at = datetime(2024, 1, 2) + timedelta(
            days=rng.choice([-3, 0, 0, 30, 30, 59, 68, 181]),
            minutes=rng.choice([0, 0, 10, 30, 60, 61, 150]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        delay = timedelta(hours=rng.choice([0, 0, 1, 24, 25, 1000, -48]))
        header = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }
        record = _make_establishment(rng) | {
            "cnpj": rng.choice([*CNPJS[:12], "", "88888888"])
        }
        rows.append(header | {"change_kind": rng.choice("IIUUUUUDX")} | record)
    return rows


def _make_record_lines(rng: random.Random) -> list[dict]:
    well_formed = [encode_delivery_line(_make_establishment(rng)) for _ in range(80)]
    malformed = [
        b"",
        b" ",
        b";",
        b'"',
        b'"1";"',
        b'"1";"RUA X\\";"2"',
        b"1;2;;3",
        b'"a;b',
        b"\xff\x85\xa0;#",
        b"#1;2",
    ]
    files = {
        "A [1].ESTABELE": well_formed[:50]
        + malformed
        + [well_formed[0] + b';"surplus"', well_formed[1][:70], well_formed[2][:-1]],
        "ação=%41.ESTABELE": well_formed[50:],
        "_old.ESTABELE": well_formed[:3],
        "B.EMPRECSV": [
            encode_delivery_line(company(**_sample_values(rng, COMPANY_VALUES)))
            for _ in range(20)
        ]
        + malformed,
        "../up.ESTABELE": well_formed[:2],
        "ESTABELE": well_formed[:2],
        "empty.SOCIOCSV": [b""],
    }
    return _number_lines(files)


def _make_lookup_lines() -> list[dict]:
    lines = [
        b'"0001";"S\xc3O PAULO"',
        b'"0002";""',
        b'"0002";"RIO"',
        b'"";"SEM C\xd3DIGO"',
        b'"0111301"',
        b"169;a;b",
    ]
    return _number_lines({"extra.MUNCSV": lines, "extra.CNAECSV": lines})


def _number_lines(files: dict[str, list[bytes]]) -> list[dict]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": line_id, "file_name": name, "raw_bytes": line}
        for line_id, (name, line) in enumerate(lines)
    ]
