"""Gold datasets for lookup services: a company contact directory and one nested document per company."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import matches
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.plans.silver import get_latest_valid_rows
from firmlake.register import ESTABLISHMENTS, PARTNERS
from firmlake.sources.scratch import materialize, release_materialized
from firmlake.sources.tables import GOLD, Layout, write_json_lines, write_stage

# Fields of a document and of the structs in its two arrays. The field order also defines each array's sort order.
COMPANY_FIELDS = ("cnpj", "razao_social", "cod_natureza_juridica", "capital_social")
ESTABLISHMENT_FIELDS = (
    "cnpj_ordem",
    "nome",
    "st_cadastral",
    "dt_inicio",
    "cod_cnaes",
    "uf",
    "cod_municipio",
)
PARTNER_FIELDS = (
    "identificador_socio",
    "nome_socio",
    "cnpj_cpf_socio",
    "cod_qualificacao",
)


def clean_phone(area_code: Column | str, number: Column | str) -> Column:
    """Normalize a phone to a two-digit area code followed by an eight- or nine-digit number.

    Returns null if either part has the wrong length or the number is a single repeated digit.
    """
    area, local = (
        F.regexp_replace(part, "[^0-9]+", "") for part in (area_code, number)
    )
    return F.when(
        (F.length(area) == 2) & matches(local, r"(?!(.)\1*\z).{8,9}"),
        F.concat(area, local),
    )


def clean_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters.

    Returns null unless it has a local part, exactly one ``@``, a dot in the domain and no spaces.
    """
    trimmed = F.trim(email)
    is_valid = matches(trimmed, r"[^@ ]++@[^@ .]*+\.[^@ ]*+")
    return F.when(is_valid, F.translate(trimmed, ascii_uppercase, ascii_lowercase))


def company_contacts(establishments: DataFrame) -> DataFrame:
    """Return ``cnpj, kind, contact, establishments``: each valid phone and email with its establishment count."""
    phones = [("phone", clean_phone(f"ddd{i}", f"telefone{i}")) for i in (1, 2)]
    candidates = [*phones, ("email", clean_email("email"))]
    pairs = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), value.alias("contact"))
            for kind, value in candidates
        )
    )
    contacts = establishments.select("cnpj", "cnpj_ordem", F.inline(pairs)).filter(
        F.col("contact").isNotNull()
    )
    return contacts.groupBy("cnpj", "kind", "contact").agg(
        F.count_distinct("cnpj_ordem").alias("establishments")
    )


def rank_contacts(contacts: DataFrame) -> DataFrame:
    """Add ``shared_by``, the number of companies using each contact, and a ``preferred`` flag to ``company_contacts``.

    Each company has one preferred contact per kind, chosen by lowest ``shared_by``, then most establishments, then
    smallest value. Both columns use aggregations, so hot keys such as an accountant's phone or a retail chain do not
    end up in a single task. Only shared contacts and companies with multiple candidates are joined back.
    """
    shared = count_by(contacts, ["kind", "contact"], "shared_by").filter(
        "shared_by > 1"
    )
    with_counts = lookup_join(contacts, shared, ["kind", "contact"], "left").fillna(
        1, "shared_by"
    )
    best_contact = F.min(F.struct("shared_by", -F.col("establishments"), "contact"))[
        "contact"
    ]
    preferred = with_counts.groupBy("cnpj", "kind").agg(
        best_contact.alias("best"), F.count("*").alias("options")
    )
    joined = lookup_join(
        with_counts, preferred.filter("options > 1"), ["cnpj", "kind"], "left"
    )
    return joined.select(
        *with_counts.columns,
        (F.col("contact") == F.coalesce("best", "contact")).alias("preferred"),
    )


def company_contact_directory(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the phones and emails of active companies, marking each company's least shared ones as preferred."""
    contacts = materialize(
        company_contacts(Extract(spark, extract_dir).active_establishments())
    )
    table = write_stage(
        rank_contacts(contacts), Layout.at(spark, root), GOLD, "company_contacts"
    )
    release_materialized(contacts)
    return table


def company_documents(
    companies: DataFrame, establishments: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build one row per company with its ``establishments`` and distinct ``partners`` nested as arrays.

    ``companies`` and ``establishments`` must already be deduplicated. Arrays are never truncated, are sorted with
    nulls first, and are empty rather than null. Both arrays share one join, which computes each input once and drops
    rows with no matching company before aggregation. A document is a single value, so the largest one must fit in
    a task's memory.
    """
    children = {
        "establishments": establishments.select("cnpj", *ESTABLISHMENT_FIELDS),
        "partners": partners.select("cnpj", *PARTNER_FIELDS).distinct(),
    }
    establishment_rows, partner_rows = (
        df.select("cnpj", F.struct(*df.columns[1:]).alias(name))
        for name, df in children.items()
    )
    child_rows = establishment_rows.unionByName(partner_rows, allowMissingColumns=True)
    joined = companies.select(*COMPANY_FIELDS).join(child_rows, "cnpj", "left")
    return joined.groupBy("cnpj").agg(
        *(F.first(field).alias(field) for field in COMPANY_FIELDS[1:]),
        *(F.sort_array(F.collect_list(name)).alias(name) for name in children),
    )


def company_documents_export(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one JSON line per valid company, with the latest row of each establishment and all partners nested."""
    extract = Extract(spark, extract_dir)
    companies = extract.companies().select(*COMPANY_FIELDS)
    establishments = get_latest_valid_rows(extract.landed(ESTABLISHMENTS))
    documents = company_documents(companies, establishments, extract.landed(PARTNERS))
    return write_json_lines(
        documents, Layout.at(spark, root).path(GOLD, "company_documents")
    )
