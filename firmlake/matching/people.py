"""Entity resolution for partners who are individuals.

The register exposes only six digits of a person's CPF, which are not unique, and spells names inconsistently,
so neither field identifies a person on its own. Records with the same digits and normalised name form a
profile. Two profiles with compatible age bands are linked if

* they have the same digits and their names differ by a typo;
* they have the same digits and one name is an unambiguous abbreviation of the other; or
* one has no valid digits and its name matches exactly one profile that does.

Each connected component of profiles is one person. Ambiguous records are left unmerged, since a false match
is more harmful than a missed one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_of
from firmlake.functions.text import strip_accents
from firmlake.network.links import PERSON_KEY
from firmlake.operators.graph.components import connected_components
from firmlake.operators.pairs import fan_out_join
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import PARTNERS, PERSON_PARTNER
from firmlake.sources.scratch import materialize

# Particles that are often omitted from Portuguese names.
PARTICLES = ("DA", "DAS", "DE", "DO", "DOS")

# Allow one edit per this many characters, up to a maximum edit distance of two.
CHARACTERS_PER_EDIT = 12


def normalise_name(name: Column | str) -> Column:
    """Uppercase a name and strip accents, punctuation, particles and extra whitespace. Return null if empty."""
    words = F.regexp_replace(F.upper(strip_accents(name)), r"[\s.,;/-]+", " ")
    cleaned = F.regexp_replace(
        words, rf"[^\p{{L}}\p{{N}} ]|(?<= )(?:{'|'.join(PARTICLES)})(?= )", ""
    )
    return F.nullif(F.trim(F.regexp_replace(cleaned, " +", " ")), F.lit(""))


def extract_unmasked_digits(masked_cpf: Column | str) -> Column:
    """Extract the six visible CPF digits from any mask format. Return null if they are missing or all identical."""
    return F.nullif(
        F.regexp_extract(masked_cpf, r"\A\D*(?!(\d)\1{5})(\d{6})\D*\z", 2), F.lit("")
    )


def resolve_people(partners: DataFrame) -> DataFrame:
    """Resolve individual partners to people, returning one row per distinct name and masked CPF.

    ``person_id`` is shared by all of a person's records, ``person_name`` is their longest normalised name,
    ``variants`` is their record count, and ``partner_rows`` is the number of source rows for this record.
    """
    records = _build_person_records(partners)
    named_records = records.filter(F.col("name").isNotNull())
    profiles = materialize(
        named_records.groupBy("profile", "digits", "name").agg(
            F.bit_or("ages").alias("ages")
        )
    )
    edges = _match_by_digits(profiles).union(_match_by_name_only(profiles))
    components = connected_components(edges).selectExpr("node AS profile", "component")
    resolved = materialize(
        lookup_join(records, components, ["profile"], "left").withColumn(
            "person_id", F.md5(F.coalesce("component", "profile"))
        )
    )
    longest_name = F.max(F.struct(F.length("name"), "partner_rows", "name"))["name"]
    people = resolved.groupBy("person_id").agg(
        longest_name.alias("person_name"), F.count("*").alias("variants")
    )
    enriched = lookup_join(resolved, people, ["person_id"])
    return enriched.select(
        *PERSON_KEY, "person_id", "person_name", "variants", "partner_rows"
    )


def _build_person_records(partners: DataFrame) -> DataFrame:
    """Deduplicate individual partners and add the normalised name, CPF digits, age band bitmask and profile key."""
    age_bit = F.expr(
        "if(faixa_etaria RLIKE '^[1-9]$', shiftleft(1, try_cast(faixa_etaria AS int)), NULL)"
    )
    records = materialize(
        partners.filter(F.col("identificador_socio") == PERSON_PARTNER)
        .groupBy(*PERSON_KEY)
        .agg(F.count("*").alias("partner_rows"), F.bit_or(age_bit).alias("ages"))
        .withColumns(
            {
                "name": normalise_name("nome_socio"),
                "digits": extract_unmasked_digits("cnpj_cpf_socio"),
            }
        )
    )
    # A record without a name cannot be matched, so it gets its own profile.
    profile_key = F.coalesce(
        F.concat(F.coalesce("digits", F.lit("")), F.lit("|"), "name"),
        F.to_json(F.struct(*PERSON_KEY)),
    )
    return records.withColumn("profile", profile_key)


def _prepare_join_side(profiles: DataFrame, join_key: str, alias: str) -> DataFrame:
    return profiles.select(join_key, F.struct("profile", "name", "ages").alias(alias))


def _age_bands_compatible() -> Column:
    """Check whether profiles ``a`` and ``b`` have equal or adjacent age bands, or either has no age band."""
    return F.expr(
        "coalesce((a.ages & (b.ages | shiftleft(b.ages, 1) | shiftright(b.ages, 1))) != 0, true)"
    )


def _match_by_digits(profiles: DataFrame) -> DataFrame:
    """Match profiles with the same CPF digits whose names differ by a typo or an unambiguous abbreviation.

    Each blocking key combines the digits, the first or last name, and a prefix or suffix of the other.
    """
    first_name = F.substring_index("name", " ", 1)
    last_name = F.substring_index("name", " ", -1)
    blocking_keys = [
        F.xxhash64("digits", full_token, F.substring(partial_token, start, 3))
        for full_token, partial_token in (
            (first_name, last_name),
            (last_name, first_name),
        )
        for start in (1, -3)
    ]
    blocks = profiles.filter(F.col("digits").isNotNull()).withColumn(
        "block", F.explode(F.array(*blocking_keys))
    )
    joined = fan_out_join(
        _prepare_join_side(blocks, "block", "a"),
        _prepare_join_side(blocks, "block", "b"),
        "block",
    )
    pairs = materialize(
        joined.filter("a.profile != b.profile")
        .filter(_age_bands_compatible())
        .select("a", "b")
        .distinct()
    )

    name_a, name_b = F.col("a.name"), F.col("b.name")
    typo_matches = pairs.filter(_is_typo(name_a, name_b)).select(
        "a.profile", "b.profile"
    )
    abbreviation_matches = (
        pairs.filter(_is_abbreviation(name_a, name_b))
        .groupBy("a.profile")
        .agg(F.min("b.profile"), F.count("*").alias("options"))
        .filter("options = 1")
    )
    return typo_matches.union(abbreviation_matches.drop("options"))


def _is_typo(name_a: Column, name_b: Column) -> Column:
    """Check whether two names differ by a small edit distance for their length. Standalone initials must match."""
    allowed_edits = F.floor(
        F.least(F.length(name_a), F.length(name_b)) / CHARACTERS_PER_EDIT
    )
    initials_a, initials_b = (
        F.regexp_extract_all(name, F.lit(r"(?<!\S)\S(?!\S)"), 0)
        for name in (name_a, name_b)
    )
    return F.levenshtein(name_a, name_b, 2).between(1, allowed_edits) & (
        initials_a == initials_b
    )


def _is_abbreviation(short_name: Column, full_name: Column) -> Column:
    """Check whether ``short_name`` is ``full_name`` with middle names omitted or reduced to initials."""

    def build_token_pattern(token: Column) -> Column:
        return F.concat(
            F.lit("(?>.*? "),
            token,
            F.when(F.length(token) == 1, ")").otherwise("(?= |$))"),
        )

    same_first_and_last = all_of(
        F.substring_index(short_name, " ", end)
        == F.substring_index(full_name, " ", end)
        for end in (1, -1)
    )
    subsequence_pattern = F.concat(
        F.lit("^"),
        F.array_join(F.transform(F.split(short_name, " "), build_token_pattern), ""),
    )
    return same_first_and_last & F.regexp_like(
        F.concat(F.lit(" "), full_name), subsequence_pattern
    )


def _match_by_name_only(profiles: DataFrame) -> DataFrame:
    with_digits = _prepare_join_side(
        profiles.filter(F.col("digits").isNotNull()), "name", "b"
    )
    candidates = with_digits.groupBy("name").agg(
        F.min("b").alias("b"), F.count("*").alias("bearers")
    )
    pairs = _prepare_join_side(
        profiles.filter(F.col("digits").isNull()), "name", "a"
    ).join(candidates.filter("bearers = 1"), "name")
    return pairs.filter(_age_bands_compatible()).select("a.profile", "b.profile")


def partner_identity_resolution(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Resolve partner records to people, allowing for masked CPFs, abbreviations and spelling variants."""
    return resolve_people(Extract(spark, extract_dir).landed(PARTNERS))
