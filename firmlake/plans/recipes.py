"""Validation rules and type conversions that turn bronze rows into silver rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_of
from firmlake.functions.dates import (
    compact_date,
    parse_compact_date_from,
    is_compact_date_from,
)
from firmlake.functions.text import is_digits, is_member
from firmlake.operators.columns import (
    convert_columns,
    fold_accents,
    map_characters,
    parse_decimal,
)
from firmlake.operators.relate import attach_names
from firmlake.operators.rows import (
    filter_by_pattern,
    deduplicate_by_key,
    drop_missing_values,
)
from firmlake.register import FIRST_PLAUSIBLE_YEAR, STATES

CHECKED_COLUMNS = (
    "st_cadastral",
    "cod_cnaes",
    "cod_municipio",
    "uf",
    "dt_inicio",
    "dt_st_cadastral",
)
DATE_COLUMNS = ("dt_st_cadastral", "dt_inicio", "dt_st_especial")
LEGAL_NATURE_PATTERN = "[0-9]{4}"

# Character mapping applied to published activity names. The second string is one letter short, so the last
# six letters map incorrectly ("açúcar" becomes "acecar"); existing dashboards match on these spellings.
PUBLISHED_LETTER_MAP = ("çãáéíóúâêîôû", "caaeioeioou")


def establishment_rules() -> dict[str, Column]:
    """Return the conditions that a bronze establishment must satisfy, keyed by violation name."""
    return {
        "bad_status": is_digits("st_cadastral", 2),
        "no_activity": F.col("cod_cnaes").isNotNull(),
        "no_municipality": F.col("cod_municipio").isNotNull(),
        "bad_state": is_member("uf", STATES),
        "bad_start_date": is_compact_date_from("dt_inicio", FIRST_PLAUSIBLE_YEAR),
        "bad_status_date": is_compact_date_from(
            "dt_st_cadastral", FIRST_PLAUSIBLE_YEAR
        ),
    }


def is_valid_establishment() -> Column:
    """Return a predicate that is true when a bronze establishment passes all validation rules."""
    return all_of(establishment_rules().values())


def type_establishments(landed: DataFrame) -> DataFrame:
    """Cast the status to an integer and parse the three date columns."""
    date_exprs = {column: compact_date(column) for column in DATE_COLUMNS}
    return convert_columns(
        landed, {"st_cadastral": F.col("st_cadastral").try_cast("int"), **date_exprs}
    )


def conform_establishments(
    landed: DataFrame, normalize_case: bool = False
) -> DataFrame:
    """Filter to valid establishments and cast them, keeping duplicates. ``normalize_case`` uppercases ``uf``."""
    typed_df = type_establishments(landed.filter(is_valid_establishment()))
    return (
        convert_columns(typed_df, {"uf": F.upper("uf")}) if normalize_case else typed_df
    )


def conform_companies(landed: DataFrame) -> DataFrame:
    """Return one row per company, with a name, a well-formed legal nature and numeric capital.

    Deduplication runs before validation, so a company whose first row in sort order is invalid is dropped even
    if another of its rows would pass. The company quarantine lists those cases.
    """
    deduplicated_df = deduplicate_by_key(landed, ["cnpj"])
    named_df = drop_missing_values(deduplicated_df, ["razao_social"])
    valid_df = filter_by_pattern(
        named_df, "cod_natureza_juridica", LEGAL_NATURE_PATTERN
    )
    return parse_decimal(valid_df, "capital_social")


def conform_code_list(landed: DataFrame, fold: bool = False) -> DataFrame:
    """Deduplicate by code, keeping the name that sorts first (nulls first); ``fold`` strips its accents."""
    code_col, name_col = landed.columns
    deduplicated_df = deduplicate_by_key(landed, [code_col])
    return fold_accents(deduplicated_df, name_col) if fold else deduplicated_df


def conform_activities(landed: DataFrame) -> DataFrame:
    """Return the activity lookup with its published spellings; ``conform_code_list(fold=True)`` gives correct ones."""
    return map_characters(conform_code_list(landed), "descricao", *PUBLISHED_LETTER_MAP)


def conform_partners(landed: DataFrame, roles_df: DataFrame) -> DataFrame:
    """Drop duplicate partner rows, parse the entry date and look up the role name."""
    entry_date = parse_compact_date_from("dt_entrada", FIRST_PLAUSIBLE_YEAR)
    typed_df = convert_columns(landed.distinct(), {"dt_entrada": entry_date})
    return attach_names(
        typed_df, roles_df, "cod_qualificacao", "qualificacao", how="left"
    )
