"""Edges between companies, derived from the partner table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import is_digits
from firmlake.operators.relate import lookup_join
from firmlake.operators.rows import drop_missing_values
from firmlake.register import COMPANY_PARTNER, PERSON_PARTNER

# CPFs are masked, so identifying a person requires a composite key of name and CPF.
PERSON_KEY = ("nome_socio", "cnpj_cpf_socio")


def filter_person_partners(partners: DataFrame) -> DataFrame:
    """Return the partner rows for individuals with a complete ``PERSON_KEY``."""
    return drop_missing_values(
        partners.filter(F.col("identificador_socio") == PERSON_PARTNER), PERSON_KEY
    )


def build_ownership_edges(partners: DataFrame) -> DataFrame:
    """Return the distinct ``(owner, owned)`` CNPJ pairs, including self-ownership."""
    corporate = partners.filter(
        (F.col("identificador_socio") == COMPANY_PARTNER)
        & is_digits("cnpj_cpf_socio", 14)
    )
    return corporate.select(
        F.substring("cnpj_cpf_socio", 1, 8).alias("owner"), F.col("cnpj").alias("owned")
    ).distinct()


def get_intercompany_edges(partners: DataFrame) -> DataFrame:
    """Return the edges from ``build_ownership_edges``, excluding self-loops."""
    return build_ownership_edges(partners).filter(F.col("owner") != F.col("owned"))


def get_shared_partner_edges(partners: DataFrame) -> DataFrame:
    """Return ``(person, cnpj, first_company)`` for each company of a person who is a partner in more than one.

    ``first_company`` is the minimum CNPJ among that person's companies. Linking each company to it connects
    them all with a linear number of edges, whereas pairwise edges would be quadratic.
    """
    person_id = F.concat_ws(
        ":", F.length("cnpj_cpf_socio"), "cnpj_cpf_socio", "nome_socio"
    )
    holdings = (
        filter_person_partners(partners)
        .select(person_id.alias("person"), "cnpj")
        .distinct()
    )
    people = holdings.groupBy("person").agg(
        F.min("cnpj").alias("first_company"), F.count("*").alias("companies")
    )
    return lookup_join(
        holdings, people.filter("companies > 1").drop("companies"), ["person"]
    )
