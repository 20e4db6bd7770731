"""PII detection rules: the patterns that generate candidate spans, and the labelers that vote on them.

Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching linear and prevent stack
overflows on arbitrarily long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substring,
    when,
)

from staycast.llm.documents import evaluate_once

# Frequent given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|George|Hans|"
    "Isabel|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Luis|Lukas|"
    "Maria|María|Marie|Mary|Michael|Michel|Miguel|Nicolas|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|"
    "Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
SURNAMES = (
    "Anderson|Becker|Bernard|Brown|Davis|Doe|Dubois|Dupont|Durand|Fernández|Fischer|Garcia|García|González|Hernández|"
    "Jackson|Johnson|Jones|Lefebvre|López|Martin|Martínez|Meyer|Miller|Moore|Moreau|Müller|Pérez|Rodríguez|Sánchez|"
    "Schmidt|Schneider|Smith|Taylor|Thompson|Wagner|Weber|Williams|Wilson"
)
# Capitalised words that indicate an organisation, a place or a title rather than a person.
NON_NAME_WORDS = (
    "Agreement|Airport|Avenue|Bank|Church|City|College|Commons|Company|Corporation|County|Department|Foundation|"
    "General|Hospital|Inc|Institute|License|Ltd|Museum|Public|Road|School|Software|Street|University"
)
# Honorifics and salutations that precede a name but are not part of it.
FORMS_OF_ADDRESS = "Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
# Context keywords that precede a card number, a phone number, or a non-personal identifier.
CARD_CUES = "amex|card|carte|karte|mastercard|tarjeta|visa"
PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|téléphone"
TECHNICAL_CUES = "build|checksum|commit|isbn|md5|order|sha[0-9-]*|version"
# Street name suffixes and well-known access key prefixes.
STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Way"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|github_pat_|[ps]k_live_|xox[abp]-"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(position: Column) -> Column:
        value = substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return when(value > 9, value - 9).otherwise(value)

    positions = sequence(lit(1), length(digits))
    return (
        aggregate(positions, lit(0), lambda acc, position: acc + luhn_term(position))
        % 10
        == 0
    )


def _is_card(span: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        return when(length(digits).between(12, 19), _passes_luhn(digits)).otherwise(
            False
        )

    return evaluate_once(_extract_digits(span), is_valid)


def _is_iban(span: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""

    def next_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    characters = regexp_extract_all(
        regexp_replace(span, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    return aggregate(characters, lit(0), next_remainder) == 1


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` generates candidate spans and only runs on texts that match ``clue``, a much cheaper prefilter.
    ``valid`` optionally checks a strict format or checksum. ``gazetteer`` matches known words in the span and ``cues``
    matches keywords before it. Valid spans of a ``base`` kind are always reported, regardless of the classifier.
    """

    name: str
    clue: str
    pattern: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    base: bool = False


DIGIT = "[0-9]"
# Base kinds must come first.
KINDS = (
    PiiKind(
        "email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|write to",
        valid=lambda span: lit(True),
        gazetteer=r"(?i)\.(?:com|de|edu|es|eu|fr|gov|io|net|org|uk)$",
        base=True,
    ),
    PiiKind(
        "ip",
        clue=DIGIT,
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|server",
        valid=_matches(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        base=True,
    ),
    PiiKind(
        "card",
        clue=DIGIT,
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues=CARD_CUES,
        valid=_is_card,
        gazetteer=r"^(?:3[47]|4|5[1-5]|6011)[0-9 -]{11,22}$",
        base=True,
    ),
    PiiKind(
        "phone",
        clue=DIGIT,
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=PHONE_CUES,
        valid=lambda span: length(_extract_digits(span)).between(9, 15),
        gazetteer=r"^\+(?:1|3[349]|4[1349]|52|61|8[16]|91)[^+]{8}",
        base=True,
    ),
    PiiKind(
        "local_phone",
        clue=DIGIT,
        pattern=r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        cues=PHONE_CUES,
        valid=_matches(r"^\(?[2-9]..[^0-9]+[2-9]"),
    ),
    # A card number next to another number is absorbed into a longer "card" match, which fails validation.
    PiiKind(
        "adjoining_card",
        clue=DIGIT,
        pattern=r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        cues=CARD_CUES,
        valid=_is_card,
    ),
    PiiKind(
        "national_id",
        clue=DIGIT,
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="social security|ssn|tax id",
        valid=_matches(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        clue=DIGIT,
        pattern=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        valid=_is_iban,
    ),
    PiiKind(
        "birth_date",
        clue=DIGIT,
        pattern=r"(?<![0-9.])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues="birth|birthday|born|dob|geboren|nacid[ao]|naissance|née?",
    ),
    PiiKind(
        "address",
        clue=DIGIT,
        pattern=r"(?<![0-9.-])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
        cues="address|adresse|dirección|lives at|ship to",
        gazetteer=rf" (?:{STREET_TYPES})\b",
    ),
    PiiKind(
        "access_key",
        clue="[0-9_]|AKIA|ASIA",
        pattern=rf"(?<![\w-])(?={KEY_PREFIXES}|[A-Za-z_-]*+[0-9])[\w-]{{20,}}+",
        cues="bearer|key|secret|token",
        gazetteer=f"^(?:{KEY_PREFIXES})",
    ),
    PiiKind(
        "password",
        clue="[=:]",
        pattern=r"""(?<=[=:]["' ]{0,2})[^\s"',;]{6,}+""",
        cues="contraseña|mot de passe|passwd|password|passwort|pwd|secret",
    ),
    PiiKind(
        "name",
        clue=" ",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{FORMS_OF_ADDRESS})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        cues=f"{FORMS_OF_ADDRESS}|name|regards|signed|sincerely",
        gazetteer=f"(?:^| )(?:{GIVEN_NAMES}) ",
    ),
)


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span with its kind and the context immediately before and after it."""

    kind: PiiKind
    span: Column
    before: Column
    after: Column


def _vote(vote: int, condition: Column) -> Column:
    return when(condition, vote).otherwise(0)


def _is_preceded_by(left_context: Column, cues: str) -> Column:
    """Check whether the left context ends with one of the cues, optionally followed by filler such as "number is"."""
    filler = "(?: (?:at|is|me|no|number|on|us)){0,2}"
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues}){filler}[^\p{{L}}\p{{N}}]{{1,5}}\z"
    )


# Labeling functions: each votes 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Candidate], Column]] = {
    "regex_format": lambda c: (
        when(c.kind.valid(c.span), 1).otherwise(-1) if c.kind.valid else lit(0)
    ),
    "regex_random": lambda c: _vote(
        1, c.span.rlike(r"^(?=[\w-]{16,}+$)(?:[A-Za-z_-]*+[0-9]++[A-Za-z]){3}")
    ),
    "regex_placeholder": lambda c: _vote(
        -1, c.span.rlike(r"(?i)0{7}|1234567|x{5}|\*{4}|^(\p{L}++) \1\b|^[<\[{$]")
    ),
    "gazetteer_of_kind": lambda c: (
        _vote(1, c.span.rlike(c.kind.gazetteer)) if c.kind.gazetteer else lit(0)
    ),
    "gazetteer_surname": lambda c: _vote(1, c.span.rlike(f" (?:{SURNAMES})$")),
    "gazetteer_not_a_name": lambda c: _vote(
        -1, c.span.rlike(rf"^(?:\p{{L}}++ ){{0,2}}(?:{NON_NAME_WORDS})\b")
    ),
    "context_cue": lambda c: _vote(1, _is_preceded_by(c.before, c.kind.cues)),
    "context_technical": lambda c: _vote(-1, _is_preceded_by(c.before, TECHNICAL_CUES)),
    "context_unit": lambda c: _vote(
        -1, c.after.rlike(r"^ ?(?:bytes|[GM]B|k[gm]|ms|px)\b")
    ),
}

# Classifier features in addition to the votes and the kind. The labelers do not use them.
TRAITS: dict[str, Callable[[Candidate], Column]] = {
    "long": lambda c: length(c.span) >= 16,
    "assigned": lambda c: c.before.rlike(r"""[=:]["' ]*\z"""),
    "glued": lambda c: c.before.rlike(r"[\p{L}\p{N}/]\z")
    | c.after.rlike(r"^[\p{L}\p{N}/]"),
}
