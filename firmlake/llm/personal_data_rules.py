"""Personal data (PII) rules: regex patterns that generate candidate spans, and the labelers that vote on them.

The patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear in time and constant
in stack depth, without changing the matches. Rules read a candidate's ``kind``, matched text (``found``) and
preceding context (``before``).
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.conditions import first_matching_name

# Valid matches of these kinds are always personal data, regardless of labeler votes.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Matches of these kinds are only candidates and must be accepted by the label model.
PROPOSED_PATTERNS = {
    "local_phone": r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![\w-])",
    "national_id": r"(?<![\w.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![\w-])",
    "bank_account": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    "secret": r"(?<![\p{L}\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+(?!\p{L})",
    "spelled_email": r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    "person": r"(\p{Lu}(?<!\p{L}.)\p{Ll}++)(?<!Dear|Hello|Mr|Mrs|Ms|Dr|Herr|Frau) (?!\1)\p{Lu}\p{Ll}++(?!\p{L})",
}
PATTERNS = BASE_PATTERNS | PROPOSED_PATTERNS

# Context keywords that precede each kind, in English, Portuguese, Spanish, French and German.
PHONE_CUES = "phone tel call mobile cell fax whatsapp telefone celular teléfono téléphone telefon"
EMAIL_CUES = "email mail contact write reach correo courriel contato kontakt"
CUES = {
    "email": EMAIL_CUES,
    "ip": "ip address host client server login endereço dirección adresse",
    "card": "card visa mastercard credit debit cartão tarjeta carte karte",
    "phone": PHONE_CUES,
    "local_phone": PHONE_CUES,
    "national_id": "ssn security taxpayer cpf identity identidade",
    "bank_account": "iban account bank transfer conta cuenta compte konto",
    "secret": "password passwd pwd secret token key bearer senha contraseña passe passwort",
    "spelled_email": EMAIL_CUES,
    "person": "mr mrs ms dr prof dear hello name signed patient regards sr sra nome nombre mme nom herr frau",
}
# Context keywords that precede non-personal data.
IMPERSONAL_CUES = "version release build commit checksum sha digest isbn doi order invoice serial sku licensed"

# Gazetteers: common given names and surnames, words in the names of places, organisations and licences, common
# top-level domains, IBAN country codes, and prefixes of card numbers and well-known access key formats.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen daniel david elizabeth emma francisco hans james jane
    javier jean jennifer joão john josé juan julia klaus laura linda lucas luis manuel maria marie mary michael michel
    nathalie patricia paul paulo pedro peter pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william
"""
SURNAMES = """
    almeida becker bernard brown costa davis doe dubois durand fernández ferreira fischer garcía gonzález johnson jones
    lima lópez martin martínez meyer miller moreau müller oliveira pereira pérez petit rodríguez sánchez santos schmidt
    schneider silva smith souza taylor wagner weber williams wilson
"""
IMPERSONAL_WORDS = """
    apache avenue bank city commons company creative foundation general group institute license new north public river
    road saint san são software south states street the united university
"""
TOP_LEVEL_DOMAINS = "br ca com de edu es eu fr gov info io it net nl org pt uk us"
IBAN_COUNTRIES = "at be br ch de dk es fi fr gb ie it nl no pl pt se"
CARD_PREFIXES = "22 23 24 25 26 27 35 4 51 52 53 54 55 6011 62 65"
KEY_PREFIXES = "aiza akia asia ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"


def is_base_match() -> Column:
    """Return whether the candidate is of a base kind and passes that kind's format validation."""
    return F.col("kind").isin(*BASE_PATTERNS) & _is_well_formed()


def labeler_votes() -> Column:
    """Return a map from labeler name to vote (+1 or -1), omitting labelers that abstain."""
    has_cue = _by_kind({kind: _is_preceded_by(words) for kind, words in CUES.items()})
    match_lower = F.lower("found")
    labelers = {
        "format": _is_well_formed(),
        "filler": F.when(
            _extract_digits().rlike(r"^(.)\1{6,}+$|^0?1234567")
            | match_lower.contains("xxxx"),
            False,
        ),
        "gazetteer": _in_gazetteer(match_lower),
        "surnames": _by_kind(
            {
                "person": F.when(
                    F.substring_index(match_lower, " ", -1).isin(SURNAMES.split()), True
                )
            }
        ),
        "impersonal_words": _by_kind(
            {
                "person": F.when(
                    match_lower.rlike(
                        f"(^| ){_regex_alternation(IMPERSONAL_WORDS)}( |$)"
                    ),
                    False,
                )
            }
        ),
        "context": F.when(has_cue, True).when(_is_preceded_by(IMPERSONAL_CUES), False),
        "field_value": F.when(
            has_cue & F.col("before").rlike(r"""[:=.] ?["']?$"""), True
        ),
    }
    vote_entries = [
        (F.lit(name), label.cast("int") * 2 - 1) for name, label in labelers.items()
    ]
    return F.map_filter(
        F.create_map(*(part for entry in vote_entries for part in entry)),
        lambda _, vote: vote.isNotNull(),
    )


def candidate_features() -> Column:
    """Return classifier features: the kind, alone and crossed with character set, length and preceding character."""
    match_text = F.col("found")
    left_context = F.rtrim("before")
    charset = first_matching_name(
        {
            "digits": match_text.rlike(r"^[^\p{L}]*+$"),
            "hexadecimal": match_text.rlike("^[0-9a-f]*+$"),
            "upper": match_text == F.upper(match_text),
            "lower": match_text == F.lower(match_text),
            "mixed": F.lit(True),
        }
    )
    length_bucket = F.concat(
        F.lit("length "),
        F.least(F.floor(F.length(match_text) / 8), F.lit(6)).cast("string"),
    )
    context_type = first_matching_name(
        {
            "assigned": left_context.rlike("""[:="']$"""),
            "in a sentence": left_context.rlike(r"[\p{L},]$"),
            "apart": F.lit(True),
        }
    )
    return F.array(
        "kind",
        *(
            F.concat_ws(": ", "kind", feature)
            for feature in (charset, length_bucket, context_type)
        ),
    )


def _is_well_formed() -> Column:
    """Return whether a candidate passes its kind's format validation, or null if the kind has none."""
    match_text = F.col("found")
    digits = _extract_digits()
    has_valid_octets = F.forall(
        F.split(match_text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return _by_kind(
        {
            "email": F.lit(True),
            "ip": has_valid_octets,
            "card": F.when(
                F.length(digits).between(16, 19), _passes_luhn(digits)
            ).otherwise(False),
            "phone": F.length(digits).between(8, 15),
            "local_phone": F.length(digits).between(10, 11),
            "national_id": ~match_text.rlike("^(000|666|9..)-|-00-|-0000$"),
            "bank_account": _passes_mod_97(F.replace(match_text, F.lit(" "))),
            "secret": F.regexp_count(
                match_text, F.lit("[0-9][A-Za-z]|[A-Za-z](?=[0-9])")
            )
            >= 3,
            "spelled_email": F.lit(True),
        }
    )


def _in_gazetteer(match_lower: Column) -> Column:
    has_known_tld = match_lower.rlike(rf"\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$")
    return _by_kind(
        {
            "email": has_known_tld,
            "card": match_lower.rlike(f"^{_regex_alternation(CARD_PREFIXES)}"),
            "bank_account": match_lower.rlike(f"^{_regex_alternation(IBAN_COUNTRIES)}"),
            "secret": F.when(
                match_lower.rlike(f"^{_regex_alternation(KEY_PREFIXES)}"), True
            ),
            "spelled_email": has_known_tld,
            "person": F.substring_index(match_lower, " ", 1).isin(GIVEN_NAMES.split()),
        }
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    return (
        F.aggregate(
            F.split(F.regexp_replace(iban, "^(.{4})(.*)$", "$2$1"), ""),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_preceded_by(words: str) -> Column:
    """Return whether any of ``words`` precedes the candidate, with at most two other words in between."""
    return F.lower("before").rlike(
        rf"(?<!\p{{L}}){_regex_alternation(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
    )


def _by_kind(rules: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, rule) for kind, rule in rules.items())
    )


def _extract_digits() -> Column:
    return F.regexp_replace("found", "[^0-9]", "")


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"
