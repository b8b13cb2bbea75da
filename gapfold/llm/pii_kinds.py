"""PII kind definitions: the patterns that extract candidate spans, and the labelers (labeling functions) that vote on them.

Labelers, rules and features are SQL predicates over a candidate's ``span`` and the text ``preceding`` and
``following`` it. Patterns are Java regular expressions. They use possessive quantifiers and match only from the
start of a character run, so that very long runs cause neither a stack overflow nor quadratic matching time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from gapfold.functions import sql

ABSTAIN = "false"


class Labelers(NamedTuple):
    """Positive regex, gazetteer and context labelers for a span, plus their negative (``*_objects``) counterparts."""

    regex: str = ABSTAIN
    gazetteer: str = ABSTAIN
    context: str = ABSTAIN
    regex_objects: str = ABSTAIN
    gazetteer_objects: str = ABSTAIN
    context_objects: str = ABSTAIN


@dataclass(frozen=True)
class PiiKind:
    """A type of PII. Candidates are the leftmost non-overlapping ``pattern`` matches in texts that pass the ``hint`` prefilter.

    If ``rule`` is set, it alone determines whether a candidate is accepted; otherwise the trained classifier does.
    """

    name: str
    hint: str
    pattern: str
    labelers: Labelers
    rule: str | None = None


def _rlike(expr: str, pattern: str) -> str:
    return f"({expr} RLIKE {sql.literal(pattern)})"


def _span_matches(pattern: str) -> str:
    return _rlike("span", f"^(?:{pattern})$")


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _preceded_by(keywords: str) -> str:
    """Build a predicate that is true if one of the ``keywords`` precedes the span with at most two words in between."""
    return _rlike(
        "preceding",
        rf"(?iu)(?<!\p{{L}}){_any_of(keywords)}(?!\p{{L}})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$",
    )


_DIGITS = "regexp_replace(span, '[^0-9]', '')"


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return f"(length({_DIGITS}) BETWEEN {min_digits} AND {max_digits})"


def _passes_luhn(min_digits: int, max_digits: int) -> str:
    """Build a Luhn check: double every second digit from the right, sum all resulting digits and require a multiple of 10."""
    luhn_term = "(digit, place) -> IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(int(digit) > 4, 9, 0))"
    checksum = f"aggregate(transform(split(reverse({_DIGITS}), ''), {luhn_term}), 0, (total, term) -> total + term)"
    return f"IF({_digit_count_between(min_digits, max_digits)}, {checksum} % 10 = 0, false)"


# Gazetteers.
_TOP_LEVEL_DOMAINS = _any_of(
    "com org net edu gov info io co uk de fr es it nl ch at ca au"
)
_ROLE_ACCOUNTS = _any_of(
    "noreply no-reply info support admin webmaster postmaster sales"
)
_CALLING_CODES = _any_of(
    "1 7 20 27 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
_TOLL_FREE_CODES = _any_of("800 833 844 855 866 877 888 0800")
_CARD_ISSUERS = _any_of("4 5[1-5] 2[2-7] 3[0478] 35 36 6011 62 65")
_IBAN_COUNTRIES = _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
_KEY_PREFIXES = _any_of(
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- xox[abp]- sk- sk_live_"
)
_GIVEN_NAMES = _any_of("""
    Ahmed Alice Ana Andrea Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen
    Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mark Martin Mary Michael Michel Mohammed Monika Nathalie
    Nicolas Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula Wei William Wolfgang Yuki""")
_FAMILY_NAMES = _any_of("""
    Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer Garcia García González Hernández
    Hoffmann Johnson Jones Khan Kim Kumar Laurent Lee Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau
    Müller Nguyen Patel Pérez Petit Rodríguez Rossi Sánchez Schmidt Schneider Schulz Silva Singh Smith Taylor
    Thompson Wagner Wang Weber Williams Wilson Zhang""")
_PLACE_AND_ORG_WORDS = _any_of(
    """
    Airport Avenue Bank City College Company Corporation County Foundation Hospital Hotel Inc Institute Lake License
    Ltd Museum New North Park Public River Road Saint San School South States Street United University"""
)
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Monsieur Madame Sr Sra Señor Señora"
_SENTENCE_STARTERS = "A And Ask At But By Call Contact Dear Email For From Hello Hi If In Meet On Thanks The This To With"
_STREET_TYPES = _any_of(
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Square Terrace Way"
)

_AFTER_REFERENCE_KEYWORD = _preceded_by(
    "order invoice isbn serial version release build ticket item part sku tracking"
)
_AFTER_ASSIGNMENT = _rlike("preceding", r"""[:=]\s*["']?$""")
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_AT = r" ?[\[({](?i:at)[\])}] ?"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?|\.)"

_EMAIL_LABELERS = Labelers(
    regex=_span_matches(
        rf"[A-Za-z0-9][\w.%+-]{{0,63}}(?:@|{_AT}).{{1,250}}[A-Za-z]{{2}}"
    ),
    gazetteer=_rlike("span", rf"(?i)\W{_TOP_LEVEL_DOMAINS}$"),
    context=_preceded_by(
        "email e-mail mail mailto contact write reach correo courriel"
    ),
    regex_objects=_rlike("span", r"(?i)\.(?:png|jpe?g|gif|svg|js|css|[0-9]++)$"),
    gazetteer_objects=_rlike("span", rf"(?i)^{_ROLE_ACCOUNTS}\b"),
    context_objects=_preceded_by("ssh clone install"),
)
_IP_ADDRESS_LABELERS = Labelers(
    regex=_span_matches(
        r"(?:[1-9][0-9]{0,2})(?:\.[0-9]{1,3}){3}|(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}|\p{XDigit}{4}\S*::\S+"
    ),
    gazetteer=_rlike(
        "span",
        r"(?i)^(?:(?!(?:0|10|127|255)\.|192\.168\.)[0-9]++\.|(?:2[0-9a-c]\w\w|fe80):)",
    ),
    context=_preceded_by("ip ipv4 ipv6 address host client login from"),
    regex_objects=_span_matches(
        r"(?:\p{XDigit}{1,2}:){1,7}\p{XDigit}{1,2}|[0-9](?:\.[0-9]){3}"
    ),
    gazetteer_objects=_rlike("span", r"^(?:0\.|127\.|255\.|ff0[0-9]:)"),
    context_objects=_AFTER_REFERENCE_KEYWORD,
)
_CARD_LABELERS = Labelers(
    regex=_passes_luhn(13, 19),
    gazetteer=f"({_rlike('span', f'^{_CARD_ISSUERS}')} AND {_passes_luhn(15, 19)})",
    context=_preceded_by("card visa mastercard amex credit debit karte carte tarjeta"),
    regex_objects=f"NOT {_passes_luhn(13, 19)}",
    context_objects=_AFTER_REFERENCE_KEYWORD,
)
_PHONE_LABELERS = Labelers(
    regex=_span_matches(
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|[+0][1-9][0-9 ./-]{7,16}"
    ),
    gazetteer=_rlike("span", rf"^(?:(?:\+|00){_CALLING_CODES}|\([2-9][0-8][0-9]\))"),
    context=_preceded_by(
        "phone tel telephone call mobile cell fax whatsapp telefon téléphone tél teléfono móvil"
    ),
    regex_objects=f"(NOT {_digit_count_between(8, 15)} OR {_rlike('span', r'(?:19|20)[0-9]{2}-[01][0-9]-|\.(?:19|20)[0-9]{2}$')})",
    gazetteer_objects=_rlike("span", rf"^(?:\+1\W?)?\(?{_TOLL_FREE_CODES}\W"),
    context_objects=_AFTER_REFERENCE_KEYWORD,
)
_BANK_ACCOUNT_LABELERS = Labelers(
    regex=_span_matches(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"),
    gazetteer=_rlike("span", f"^{_IBAN_COUNTRIES}"),
    context=_preceded_by("iban account bank konto compte cuenta"),
    context_objects=_AFTER_REFERENCE_KEYWORD,
)
_NATIONAL_ID_LABELERS = Labelers(
    regex=_span_matches(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    context=_preceded_by("ssn social security taxpayer"),
    context_objects=_AFTER_REFERENCE_KEYWORD,
)
_SECRET_LABELERS = Labelers(
    regex=f"({_span_matches('[A-Z0-9]{20,}+|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).++')} OR {_span_matches('[0-9a-f]++')} AND {_AFTER_ASSIGNMENT})",
    gazetteer=_rlike("span", f"^{_KEY_PREFIXES}"),
    context=_preceded_by(
        "password passwd pwd secret token key apikey bearer passwort contraseña"
    ),
    regex_objects=_span_matches(
        r"[0-9_-]++|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
    ),
    gazetteer_objects=_rlike("span", "(?i)example|placeholder|your[_-]|xxxx"),
    context_objects=_preceded_by("commit sha md5 hash checksum digest revision"),
)
_ADDRESS_LABELERS = Labelers(
    regex=_rlike(
        "following",
        r"^\.?,? (?:(?:Apt|Suite|Unit|Flat)\b|[\p{L} ,]+[0-9]{5})|^\.?, \p{Lu}",
    ),
    gazetteer=_rlike("span", f" {_STREET_TYPES}$"),
    context=_preceded_by("address live lives living resides ship deliver send"),
    regex_objects=_rlike("span", "^(?:1[89]|20)[0-9]{2} "),
    context_objects=_preceded_by("chapter page figure table section top"),
)
_PERSON_LABELERS = Labelers(
    regex=f"({_rlike('span', r' \p{Lu}\. ')} OR {_rlike('preceding', rf'\b{_any_of(_TITLES)}\.? $')})",
    gazetteer=_rlike("span", f"^{_GIVEN_NAMES} |(?:^| ){_FAMILY_NAMES}$"),
    context=_preceded_by(
        f"{_TITLES} dear name named contact signed regards sincerely patient customer nom nombre"
    ),
    regex_objects=_rlike("span", r"^(\S++) \1(?: |$)"),
    gazetteer_objects=_rlike("span", f"(?:^| ){_PLACE_AND_ORG_WORDS}(?: |$)"),
    context_objects=_rlike("preceding", r"(?i)\b(?:the|in|at|near) $"),
)

# Kinds that can be validated by format. The classifier also scores them, but the rule takes precedence.
RULE_BASED_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_LABELERS,
        rule="true",
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _IP_ADDRESS_LABELERS,
        rule=_span_matches(r"\.".join([_IPV4_OCTET] * 4)),
    ),
    PiiKind(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        _CARD_LABELERS,
        rule=_passes_luhn(16, 19),
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_LABELERS,
        rule=_digit_count_between(8, 15),
    ),
)

# Kinds that cannot be validated by format alone and rely on the classifier.
MODEL_BASED_KINDS = (
    PiiKind(
        "spelled_email",
        r"[\[({](?i:at)[\])}]",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        _EMAIL_LABELERS,
    ),
    PiiKind(
        "ipv6",
        "[0-9]",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        _IP_ADDRESS_LABELERS,
    ),
    # Card numbers that the rule-based kind misses because they are shorter or adjacent to other digits, such as an expiry date.
    PiiKind(
        "other_card",
        "[0-9]",
        r"[0-9](?<![\w+][0-9])[0-9]{3}(?:[0-9]{9,15}+|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}+)(?!\w)",
        _CARD_LABELERS,
    ),
    PiiKind(
        "local_phone",
        "[0-9]",
        r"(?=[(0-9])(?<![\w+.()/-]|[0-9)] )\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?![ ./-]?[0-9]|\w)",
        _PHONE_LABELERS,
    ),
    PiiKind(
        "bank_account",
        "[0-9]",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _BANK_ACCOUNT_LABELERS,
    ),
    PiiKind(
        "national_id",
        "[0-9]",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _NATIONAL_ID_LABELERS,
    ),
    PiiKind(
        "secret",
        "[0-9]|[A-Z]{20}",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})[\w-]{16,}+",
        _SECRET_LABELERS,
    ),
    PiiKind(
        "address",
        "[0-9]",
        rf"[0-9](?<![\w.,-][0-9])[0-9]{{0,4}}+(?: {_NAME_PATTERN}){{2,4}}+",
        _ADDRESS_LABELERS,
    ),
    PiiKind(
        "person",
        "",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_any_of(f'{_TITLES} {_SENTENCE_STARTERS}')}(?!\p{{L}}))"
        rf"(?:{_NAME_PATTERN}(?: \p{{Lu}}\.)?(?: {_NAME_PATTERN}){{1,2}}+|(?<=\b{_any_of(_TITLES)}\.? ){_NAME_PATTERN})",
        _PERSON_LABELERS,
    ),
)

KINDS = RULE_BASED_KINDS + MODEL_BASED_KINDS

# Span features passed to the classifier in addition to the labeler votes.
FEATURES = (
    "(length(span) > 12)",
    "(length(span) > 24)",
    _rlike("span", "[ .-]"),
    _AFTER_ASSIGNMENT,
    _rlike("preceding", r"(?:^|[.!?] |\n)\z"),
    _rlike("following", r"""^(?:$|[\s.,;"')])"""),
)
