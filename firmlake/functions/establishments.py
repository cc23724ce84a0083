"""Column expressions over the silver establishments table, shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.conditions import code_label, first_matching_name
from firmlake.functions.text import normalise_text, split_codes
from firmlake.register import ACTIVE, CLOSED_LABEL, REGIONS, STATES, STATUS_LABELS

# Placeholder values the register uses for a missing house number.
NO_HOUSE_NUMBER = ("", "S/N", "SN")


def is_active() -> Column:
    """Return whether the establishment is active."""
    return F.col("st_cadastral") == ACTIVE


def is_closed() -> Column:
    """Return whether the establishment is permanently closed, as opposed to void, active, suspended or unfit."""
    return ~F.col("st_cadastral").isin(list(STATUS_LABELS))


def status_label() -> Column:
    """Map the status code to its published label."""
    return code_label("st_cadastral", STATUS_LABELS, CLOSED_LABEL)


def end_date() -> Column:
    """Return the date the establishment became inactive, no earlier than its opening date; null if active."""
    return F.when(~is_active(), F.greatest("dt_st_cadastral", "dt_inicio"))


def division() -> Column:
    """Extract the division, the top level of the activity classification."""
    return F.substring("cod_cnaes", 1, 2).alias("division")


def region() -> Column:
    """Map the upper-case state code in ``uf`` to its region."""
    return first_matching_name(
        {name: F.col("uf").isin(*states) for name, states in REGIONS.items()}
    )


def all_activities() -> Column:
    """Return the deduplicated activity codes, with the main activity first."""
    return F.array_union(F.array("cod_cnaes"), split_codes("cod_cnaes2"))


def street_address() -> Column:
    """Build a normalised struct of municipality, street and house number; null if street or number is missing."""
    street = normalise_text("logradouro")
    number = normalise_text("numero")
    address = F.struct(
        "cod_municipio", street.alias("logradouro"), number.alias("numero")
    )
    return F.when(
        (F.trim("logradouro") != "")
        & ~F.upper(F.trim("numero")).isin(*NO_HOUSE_NUMBER),
        address,
    )


def email_address() -> Column:
    """Return the trimmed, lower-case email address, or null if it contains no ``@``."""
    return F.when(F.col("email").contains("@"), F.lower(F.trim("email")))


def state_bit() -> Column:
    """Encode the upper-case ``uf`` as a bit flag, so ``bit_or`` can aggregate states without a distinct count."""
    return F.expr(f"shiftleft(1, find_in_set(uf, '{','.join(STATES)}'))")
