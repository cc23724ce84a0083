"""The five marts: counts of silver establishments, enriched with names from the lookup tables.

Aggregation runs before the lookup join. A lookup table has one row per code, so the result is the same as
joining first, but the join handles one row per group instead of one per establishment, and names stay out of
the shuffle keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_of, first_matching_name
from firmlake.operators.columns import label_codes, with_year_month, rename_columns
from firmlake.operators.relate import attach_names, count_by, descending
from firmlake.register import (
    ACTIVITIES,
    CLOSED_LABEL,
    MUNICIPALITIES,
    STATUS_LABELS,
    DatasetSpec,
)
from firmlake.sources.scratch import materialize

# The only columns that the marts read from the silver establishments table.
FACT_COLUMNS = ("st_cadastral", "dt_inicio", "cod_cnaes", "uf", "cod_municipio")


@dataclass(frozen=True)
class Mart:
    """Definition of a mart that counts establishments grouped by ``keys``.

    ``columns`` lists the output columns, with the count last. ``label`` is the description column. It is
    looked up in ``code_list``, dropping unmatched codes, or holds the status label if ``code_list`` is unset.
    """

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    sorted_by: str
    label: str | None = None
    code_list: DatasetSpec | None = None

    @property
    def total(self) -> str:
        """The name of the count column."""
        return self.columns[-1]

    @property
    def order(self) -> list[Column]:
        """The sort order of the output file. The keys break ties to keep the output deterministic."""
        return descending(self.sorted_by, self.keys)

    def present(
        self, counts_df: DataFrame, lookup_tables: Mapping[DatasetSpec, DataFrame]
    ) -> DataFrame:
        """Add the label column, if any, to the aggregated counts and select the output columns."""
        if self.code_list:
            counts_df = attach_names(
                counts_df, lookup_tables[self.code_list], self.code_list.key, self.label
            )
        elif self.label:
            counts_df = label_codes(
                counts_df, "st_cadastral", STATUS_LABELS, CLOSED_LABEL, self.label
            )
        return counts_df.select(*self.columns)


BY_STATUS = Mart(
    name="estabelecimentos_por_st_cadastral",
    keys=("st_cadastral", "cod_municipio"),
    columns=("st_cadastral", "descricao_st_cadastral", "cod_municipio", "Total"),
    sorted_by="Total",
    label="descricao_st_cadastral",
)
BY_OPENING_MONTH = Mart(
    name="novos_estabelecimentos_por_periodo",
    keys=("ano_mes", "cod_municipio"),
    columns=("ano_mes", "cod_municipio", "municipio", "Total"),
    sorted_by="ano_mes",
    label="municipio",
    code_list=MUNICIPALITIES,
)
BY_ACTIVITY = Mart(
    name="principais_atividades_economicas",
    keys=("cod_cnaes", "cod_municipio"),
    columns=("cod_cnaes", "cod_municipio", "descricao", "Total"),
    sorted_by="Total",
    label="descricao",
    code_list=ACTIVITIES,
)
BY_STATE = Mart(
    name="estabelecimentos_por_estado",
    keys=("uf",),
    columns=("uf", "Total"),
    sorted_by="Total",
)
BY_MUNICIPALITY = Mart(
    name="estabelecimentos_por_municipio",
    keys=("uf", "cod_municipio"),
    columns=("uf", "cod_municipio", "municipio", "Total_estabelecimentos"),
    sorted_by="Total_estabelecimentos",
    label="municipio",
    code_list=MUNICIPALITIES,
)
MARTS = (BY_STATUS, BY_OPENING_MONTH, BY_ACTIVITY, BY_STATE, BY_MUNICIPALITY)


def build_marts(
    establishments_df: DataFrame,
    lookup_tables: Mapping[DatasetSpec, DataFrame],
    marts: Sequence[Mart] = MARTS,
) -> dict[Mart, DataFrame]:
    """Build the given marts in a single scan of the silver establishments."""
    facts_df = with_year_month(
        establishments_df.select(*FACT_COLUMNS), "dt_inicio", "ano_mes"
    )
    if len(marts) == 1:
        counts_by_mart = {
            mart: count_by(facts_df, mart.keys, mart.total) for mart in marts
        }
    else:
        counts_by_mart = _count_in_one_scan(facts_df, marts)
    return {mart: mart.present(counts_by_mart[mart], lookup_tables) for mart in marts}


def _count_in_one_scan(
    facts_df: DataFrame, marts: Sequence[Mart]
) -> dict[Mart, DataFrame]:
    """Compute all counts in one grouping sets aggregation, whose result is no larger than the marts combined."""
    keys = list(dict.fromkeys(key for mart in marts for key in mart.keys))
    mart_name = first_matching_name(
        {
            mart.name: all_of(
                F.grouping(key) == int(key not in mart.keys) for key in keys
            )
            for mart in marts
        }
    )
    grouped = facts_df.groupingSets([mart.keys for mart in marts], *keys)
    counts_df = materialize(
        grouped.agg(mart_name.alias("mart"), F.count("*").alias("rows"))
    )
    return {
        mart: rename_columns(
            counts_df.filter(F.col("mart") == mart.name), {"rows": mart.total}
        )
        for mart in marts
    }
