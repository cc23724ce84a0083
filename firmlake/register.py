"""Schemas and code constants for the register's nine datasets."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class DatasetSpec:
    """Definition of a register dataset: file suffix, table name and columns in file order."""

    suffix: str
    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The column referenced by foreign keys in other datasets."""
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        """The bronze schema. All columns are strings because type inference would drop leading zeros from codes."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )


# File suffixes, table names and record layouts of the register.
ESTABLISHMENTS = DatasetSpec(
    "ESTABELE",
    "estabelecimentos",
    (
        "cnpj",
        "cnpj_ordem",
        "cnpj_verificador",
        "identificador_mtz_fil",
        "nome",
        "st_cadastral",
        "dt_st_cadastral",
        "cod_motivo",
        "nm_cid_exterior",
        "cod_pais",
        "dt_inicio",
        "cod_cnaes",
        "cod_cnaes2",
        "tp_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "cod_municipio",
        "ddd1",
        "telefone1",
        "ddd2",
        "telefone2",
        "ddd_fax",
        "fax",
        "email",
        "st_especial",
        "dt_st_especial",
    ),
)
COMPANIES = DatasetSpec(
    "EMPRECSV",
    "empresas",
    (
        "cnpj",
        "razao_social",
        "cod_natureza_juridica",
        "cod_qualificacao",
        "capital_social",
        "porte_empresa",
        "ente_federativo",
    ),
)
PARTNERS = DatasetSpec(
    "SOCIOCSV",
    "socios",
    (
        "cnpj",
        "identificador_socio",
        "nome_socio",
        "cnpj_cpf_socio",
        "cod_qualificacao",
        "dt_entrada",
        "cod_pais",
        "representante_legal",
        "nome_representante",
        "cod_qualificacao_representante",
        "faixa_etaria",
    ),
)
ACTIVITIES = DatasetSpec("CNAECSV", "cnaes", ("cod_cnaes", "descricao"))
REASONS = DatasetSpec("MOTCSV", "motivos", ("cod_motivo", "descricao"))
MUNICIPALITIES = DatasetSpec("MUNCSV", "municipios", ("cod_municipio", "descricao"))
LEGAL_NATURES = DatasetSpec(
    "NATJUCSV", "natureza_juridica", ("cod_natureza_juridica", "descricao")
)
COUNTRIES = DatasetSpec("PAISCSV", "paises", ("cod_pais", "descricao"))
QUALIFICATIONS = DatasetSpec(
    "QUALSCSV", "qualificacoes", ("cod_qualificacoes", "descricao")
)

RECORD_TABLES = (ESTABLISHMENTS, COMPANIES, PARTNERS)
LOOKUP_TABLES = (
    ACTIVITIES,
    REASONS,
    MUNICIPALITIES,
    LEGAL_NATURES,
    COUNTRIES,
    QUALIFICATIONS,
)
CATALOGUE = RECORD_TABLES + LOOKUP_TABLES

ESTABLISHMENT_KEY = ("cnpj", "cnpj_ordem")

# The 27 state codes, by region.
REGIONS = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
STATES = tuple(sorted(state for states in REGIONS.values() for state in states))
ABROAD = "EX"

# Registration statuses (st_cadastral) and their published labels; any other status is treated as closed.
STATUS_LABELS = {1: "Nula", 2: "Ativa", 3: "Suspensa", 4: "Inapta"}
CLOSED_LABEL = "Baixada"
ACTIVE = 2
ACTIVE_CODE = "02"
UNFIT_CODE = "04"
CLOSED_CODE = "08"

# Values of identificador_mtz_fil.
HEAD_OFFICE, BRANCH = "1", "2"

# Values of identificador_socio.
COMPANY_PARTNER = "1"
PERSON_PARTNER = "2"
FOREIGN_PARTNER = "3"

# Dates before this year are placeholders or data entry errors.
FIRST_PLAUSIBLE_YEAR = 1900
