"""Weak supervision labeling functions. Each votes PII (1) or not PII (-1), or abstains (0)."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
Alice Ana Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
Elizabeth Emily Emma Francisco François Hans Isabel James Jane Javier Jean Jennifer John José Joseph
Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria Marie María Mark Mary Michael
Michel Monika Nathalie Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah
Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
SURNAMES = """
Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García González
Hoffmann Jackson Johnson Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller
Pérez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson
"""
# Words that identify a capitalized phrase as a street, or as an organization or place.
STREET_WORDS = (
    "Avenue Ave Boulevard Court Drive Lane Place Road Rd Street St Way Rue Calle Straße"
)
PLACE_WORDS = """
Airport Bank Bridge City College Company Foundation Hospital Inc Institute Island Lake License Ltd
Museum Park River Saint San Santa School Station University
"""
# Personal email providers and role-based email accounts.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
ROLE_ACCOUNTS = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
# Country codes recognized as IBAN prefixes.
IBAN_COUNTRY_CODES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"


class LabelingFunction(NamedTuple):
    """Emits ``vote`` when the candidate's ``field`` matches the pattern for its PII type."""

    name: str
    vote: int
    field: str
    patterns: Mapping[str, str]

    def votes(self, candidate: Column) -> Column:
        field_value = candidate[self.field].cast("string")
        vote_exprs = [
            when(
                candidate["kind"].isin(pii_types.split()) & field_value.rlike(pattern),
                self.vote,
            )
            for pii_types, pattern in self.patterns.items()
        ]
        return coalesce(*vote_exprs, lit(0))


def _build_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _build_cue_pattern(words: str, words_between: int = 3) -> str:
    """Build a regex for a cue word on the span's line, at most ``words_between`` words before it."""
    separator = r"[^\p{L}\n]"
    return rf"{_build_word_pattern(words)}(?:{separator}++\p{{L}}++){{0,{words_between}}}{separator}*+\z"


_VALIDATED_TYPES = "email ip card phone payment_card"
_EMAIL_TYPES = "email spelled_email"

LABELING_FUNCTIONS = (
    LabelingFunction("regex_valid", 1, "valid", {_VALIDATED_TYPES: "true"}),
    LabelingFunction("regex_invalid", -1, "valid", {_VALIDATED_TYPES: "false"}),
    LabelingFunction(
        "regex_usual_form",
        1,
        "value",
        {
            _EMAIL_TYPES: r"[. \])][a-z]{2,4}$",
            "card": r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
            "phone": r"^\+[0-9]{1,3}[ .-]",
            "number": r"^(?:(?:\+\d+ )?\(\d{3}\) ?\d{3}-|\d{3}-\d{2,3}-)\d{4}$",
            "secret": "^(?:AKIA|gh[opsu]_|sk[-_]|xox[abp]-)",
        },
    ),
    LabelingFunction(
        "regex_placeholder",
        -1,
        "value",
        {
            "ip": r"^(?:0|10|127|192\.168|255)\.",
            "card payment_card phone number secret": r"^\W*+(\w)(?:\W*+\1)*+$|123456789|(?i:xxxx)",
        },
    ),
    LabelingFunction(
        "gazetteer_head",
        1,
        "value",
        {
            "name": rf"{_build_word_pattern(GIVEN_NAMES)}[ -]",
            "account": f"^{_build_word_pattern(IBAN_COUNTRY_CODES)}",
            _EMAIL_TYPES: f"(?iu)^{_build_word_pattern(GIVEN_NAMES)}",
        },
    ),
    LabelingFunction(
        "gazetteer_tail",
        1,
        "value",
        {
            "name": rf"[ -]{_build_word_pattern(SURNAMES)}",
            "address": _build_word_pattern(STREET_WORDS),
            _EMAIL_TYPES: rf"[@ \])]{_build_word_pattern(MAIL_PROVIDERS)}",
        },
    ),
    LabelingFunction(
        "gazetteer_impersonal",
        -1,
        "value",
        {
            "name": _build_word_pattern(f"{PLACE_WORDS} {STREET_WORDS}"),
            _EMAIL_TYPES: f"^{_build_word_pattern(ROLE_ACCOUNTS)}",
        },
    ),
    LabelingFunction(
        "context_personal",
        1,
        "before",
        {
            _EMAIL_TYPES: _build_cue_pattern(
                "mail email contact write reach courriel correo"
            ),
            "ip": _build_cue_pattern("ip client host login"),
            "card payment_card": _build_cue_pattern(
                "card visa mastercard karte carte tarjeta"
            ),
            "phone number": _build_cue_pattern(
                "phone tel call mobile fax telefon téléphone teléfono ssn passport born birth dob"
            ),
            "account": _build_cue_pattern("iban account konto compte cuenta"),
            "secret": _build_cue_pattern(
                "token key secret password bearer", words_between=1
            ),
            "address": _build_cue_pattern(
                "live lives address home ship wohnt habite vive"
            ),
            "name": _build_cue_pattern(
                "mr mrs ms dr dear name signed herr frau madame señor señora", 1
            ),
        },
    ),
    LabelingFunction(
        "context_technical",
        -1,
        "before",
        {
            "ip card payment_card number account": _build_cue_pattern(
                "version release build order invoice isbn serial", words_between=1
            ),
            "secret": _build_cue_pattern(
                "commit checksum digest hash revision sha md", words_between=1
            ),
        },
    ),
)
