"""Definitions of the PII kinds: candidate patterns and their regex, gazetteer and context labelers.

Patterns are possessive and match only from the start of a run, to avoid recursion and rescanning on very long texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Each labeler either abstains or votes with a fixed polarity: 1 for PII, -1 for not PII.
LABELERS = {
    "form": 1,
    "lookalike": -1,
    "listed": 1,
    "impersonal": -1,
    "cue": 1,
    "counter_cue": -1,
}

# Gazetteers: common given names and surnames, street types, words in place and organisation names, top-level domains,
# and IBAN country codes.
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Hans Isabel James Jane Javier Jean Jennifer Jessica John Jose José Joseph Juan Julia
    Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mark Mary Matthew Michael Michel Mohammed Olga Patricia
    Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Wei William
"""
_SURNAMES = """
    Anderson Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González Johnson Jones Khan Kim
    Kumar Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Rodríguez Schmidt Schneider Singh Smith
    Taylor Wang Weber Williams Wilson
"""
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
_INSTITUTIONS = """
    Airlines Airport Bank Church City College Company Corp County Hospital Hotel Inc Institute Island Kingdom Lake Ltd
    Museum Park Republic River Saint San Santa School States University
"""
_DOMAINS = "com de edu es eu fr gov info io net org uk"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
# Titles that begin a name, and capitalised words that often precede a name but are not part of it.
_TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
_SENTENCE_STARTERS = "And Ask But By Call Contact Dear Email For From Hello Hi In Meet Thanks The To When With"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _build_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_build_alternation(words)}(?!\p{{L}})"


def _build_preceding_word_pattern(words: str) -> str:
    """Build a regex for context that ends in one of ``words``, ignoring trailing punctuation and linking words."""
    return rf"(?iu){_build_word_pattern(words)}(?:\W+(?:at|is|me|no|number|on))*\W*$"


@dataclass(frozen=True)
class PiiKind:
    """A PII kind, with its candidate pattern and a regex for each labeler that applies to it.

    ``cue`` and ``counter_cue`` match the text before a candidate. ``needs`` is a prefilter regex: texts that do not
    match it are skipped. If ``rule`` is set, it alone decides whether a candidate is PII.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    rule: Callable[[Column], Column] | None = None
    form: str | None = None
    lookalike: str | None = None
    listed: str | None = None
    impersonal: str | None = None
    cue: str | None = None
    counter_cue: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = split(reverse(_extract_digits(value)), "")
    terms = transform(
        digits,
        lambda d, i: when(i % 2 == 1, translate(d, "12345678", "24681357")).otherwise(
            d
        ),
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        rule=isnotnull,
        form=r"\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.{_build_alternation(_DOMAINS)}$",
        impersonal=rf"(?i)^{_build_alternation('admin info noreply sales support')}@",
        cue=_build_preceding_word_pattern("contact email from mail to"),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rule=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        form=r"^[1-9][0-9]{1,2}\.",
        lookalike=r"^[0-9]\.[0-9]\.",
        impersonal=r"^(?:10|127|192\.168)\.",
        cue=_build_preceding_word_pattern("address client from host ip"),
        counter_cue=_build_preceding_word_pattern("release section version"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        rule=_is_card_number,
        form=r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$",
        listed="^(?:34|37|4|5[1-5]|6011)",
        cue=_build_preceding_word_pattern("amex card mastercard visa"),
        counter_cue=_build_preceding_word_pattern("invoice isbn order tracking"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        rule=lambda value: length(_extract_digits(value)).between(9, 15),
        form=r"^\+[1-9][0-9]{0,2}[ (.-]",
        listed=r"^\+(?:1|33|34|39|44|49|55|61|81|86|91)",
        cue=_build_preceding_word_pattern("call fax mobile phone tel"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        listed=f"^{_build_alternation(_IBAN_COUNTRIES)}",
        cue=_build_preceding_word_pattern("account compte cuenta iban konto"),
        counter_cue=_build_preceding_word_pattern("order serial tracking"),
    ),
    PiiKind(
        "number",
        r"(?<![\w.+/-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+(?!\w)",
        form=r"^(?:\d{3}-\d{2}-\d{4}|\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}|\d{4}(?:[ -]?\d{4}){3})$",
        lookalike=r"^(?:(?:19|20)\d\d[ ./-]|\d\d?[./-]\d\d?[./-]\d{4}|97[89]-|\d+\.\d+$|\d{1,3}(?:[ .]000){2})",
        listed=r"^(?:34|37|4\d|5[1-5])(?:[ -]?\d){13,14}$",
        cue=_build_preceding_word_pattern(
            "account call card fax licence license mobile passport phone ssn tel telefon téléphone"
        ),
        counter_cue=_build_preceding_word_pattern(
            "doi invoice isbn order population serial total tracking version"
        ),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        form=r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]{32,}$",
        lookalike=r"^(?:[0-9a-f]{8}-[0-9a-f]{4}-|(?:[A-Za-z]+[_-]){3})",
        listed="^(?:AIza|AKIA|gh[opsu]_|[ps]k[_-]|xox[abp]-)",
        cue=_build_preceding_word_pattern(
            "apikey bearer key passwd password secret token"
        ),
        counter_cue=_build_preceding_word_pattern(
            "checksum commit digest hash md5 sha1 sha256"
        ),
    ),
    PiiKind(
        "address",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        lookalike="^(?:19|20)[0-9]{2} ",
        listed=_build_word_pattern(_STREET_TYPES),
        cue=_build_preceding_word_pattern("address live lives living resides"),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?=\.? \p{{Lu}})(?<!\b{_build_alternation(_SENTENCE_STARTERS)})"
        rf"(?:(?<=\b{_build_alternation(_TITLES)})\.)?(?: \p{{Lu}}\p{{Ll}}++){{1,3}}",
        needs=" ",
        form=rf"^{_build_alternation(_TITLES)}\.? ",
        listed=_build_word_pattern(_GIVEN_NAMES + _SURNAMES),
        impersonal=_build_word_pattern(_INSTITUTIONS + _STREET_TYPES),
        cue=_build_preceding_word_pattern(
            "contact dear name named patient regards signed sincerely"
        ),
        counter_cue=_build_preceding_word_pattern("in near the"),
    ),
)
