"""PII recognizers: the candidate span pattern and labeling functions for each entity type.

A labeler is a SQL predicate on the span's ``value`` and the text ``before`` and ``after`` it. True is a
positive vote, false is a negative vote, and null abstains. Patterns are possessive and anchored at the
start of a character run, so matching takes linear time and constant stack space on any input.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one PII entity type.

    ``hint`` is a cheap prefilter regex that matches any text ``pattern`` matches. If ``certain`` is set,
    spans that pass the ``shape`` check are always reported.
    """

    name: str
    pattern: str
    hint: str
    shape: str
    gazetteer: str
    cues: str
    certain: bool = False

    def labelers(self) -> dict[str, str]:
        is_partial_token = rf"before RLIKE r'[\p{{L}}\p{{N}}_/#-]\z' OR after RLIKE r'^([\p{{L}}_]|[.,/-]?\p{{N}})'"
        return {
            "shape": self.shape,
            "gazetteer": self.gazetteer,
            "cue": _vote_sql(
                _preceded_by_sql(self.cues), against=_preceded_by_sql(NON_PII_CUES)
            ),
            "boundary": _vote_sql(against=is_partial_token),
        }


# Gazetteers and context words, separated by spaces.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info io eu uk de fr es it nl ch ca au in jp cn br ru"
)
ROLE_MAILBOXES = (
    "admin contact hello help info noreply no-reply postmaster sales support webmaster"
)
CARD_ISSUER_PREFIXES = "22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 86 91"
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
NON_ROUTABLE_NETWORKS = "0 10 127 169.254 192.168 255"
KEY_PREFIXES = "AKIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
GIVEN_NAMES = (
    "Ahmed Alice Ana Anna Antonio Barbara Carlos Carmen Claire Daniel David Elena Elizabeth Emma Fatima "
    "Hans James Jean Jennifer John José Juan Julia Laura Linda Luis Maria Marie Mary Michael Mohammed "
    "Patricia Paul Peter Pierre Priya Robert Sarah Sophie Stefan Susan Thomas Wei William Yuki"
)
NON_PII_CUES = "build checksum commit invoice isbn order part ref release serial sha sku ticket version"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.replace('.', '[.]').split())})"


def _vote_sql(in_favour: str = "false", against: str = "false") -> str:
    return f"CASE WHEN {against} THEN false WHEN {in_favour} THEN true END"


def _matches_sql(pattern: str) -> str:
    return f"value RLIKE r'{pattern}'"


def _preceded_by_sql(cues: str) -> str:
    """Build a SQL predicate matching a cue before the span, with at most two filler words in between."""
    return rf"before RLIKE r'(?iU)(?<!\p{{L}}){_regex_alternation(cues)}(\W+(is|at|me|on|no|number|address)){{0,2}}\W*\z'"


_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS_SQL = (
    f"transform(regexp_extract_all(reverse({_DIGITS_SQL}), '.', 0), "
    "(digit, place) -> IF(place % 2 = 0, INT(digit), INT(digit) * 2 % 10 + INT(digit) DIV 5))"
)
_LUHN_CHECK_SQL = (
    f"aggregate({_LUHN_TERMS_SQL}, 0L, (total, term) -> total + term) % 10 = 0"
)
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_GAZETTEER = _vote_sql(
    _matches_sql(rf"(?i)\b{_regex_alternation(TOP_LEVEL_DOMAINS)}$"),
    against=_matches_sql(rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}\b"),
)
_EMAIL_CUES = "contact correo courriel email from mail mailto reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone telephone"

STRICT_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        shape="true",
        gazetteer=_EMAIL_GAZETTEER,
        cues=_EMAIL_CUES,
        certain=True,
    ),
    PiiRecognizer(
        "ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        shape=_matches_sql(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
        gazetteer=_vote_sql(
            against=_matches_sql(rf"^{_regex_alternation(NON_ROUTABLE_NETWORKS)}\.")
        ),
        cues="client from host ip login",
        certain=True,
    ),
    PiiRecognizer(
        "card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        shape=f"length({_DIGITS_SQL}) BETWEEN 16 AND 19 AND {_LUHN_CHECK_SQL}",
        gazetteer=_vote_sql(
            against=f"NOT {_matches_sql(f'^{_regex_alternation(CARD_ISSUER_PREFIXES)}')}"
        ),
        cues="amex card carte karte mastercard tarjeta visa",
        certain=True,
    ),
    PiiRecognizer(
        "phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        shape=f"length({_DIGITS_SQL}) BETWEEN 8 AND 15",
        gazetteer=_vote_sql(
            against=f"NOT {_matches_sql(f'^[+]{_regex_alternation(CALLING_CODES)}')}"
        ),
        cues=_PHONE_CUES,
        certain=True,
    ),
)

LOOSE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        pattern=rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint=r"at[\])]",
        shape=_vote_sql(_matches_sql(r"dot[\])]")),
        gazetteer=_EMAIL_GAZETTEER,
        cues=_EMAIL_CUES,
    ),
    PiiRecognizer(
        "phone",
        pattern=r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        shape=_vote_sql(_matches_sql(r"^\([2-9]"), against=_matches_sql(r"^\(?[01]")),
        gazetteer=_vote_sql(
            against=_matches_sql(rf"^\(?{_regex_alternation(TOLL_FREE_CODES)}")
        ),
        cues=_PHONE_CUES,
    ),
    PiiRecognizer(
        "national_id",
        pattern=r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="[0-9]",
        shape=f"NOT {_matches_sql('-00-|-0000')}",
        gazetteer=_vote_sql(against=_matches_sql("^(000|666|9)")),
        cues="insurance security ssn taxpayer",
    ),
    PiiRecognizer(
        "secret",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        hint="[0-9]",
        shape=_vote_sql(against="regexp_count(value, '[A-Za-z][0-9]') < 3"),
        gazetteer=_vote_sql(_matches_sql(f"^{_regex_alternation(KEY_PREFIXES)}")),
        cues="apikey bearer key passwd password secret token",
    ),
    PiiRecognizer(
        "address",
        pattern=r"(?<![0-9])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        hint="[0-9]",
        shape=_vote_sql(against=_matches_sql("^0")),
        gazetteer=_matches_sql(f" {_regex_alternation(STREET_TYPES)}$"),
        cues="address deliver live lives resides ship",
    ),
    PiiRecognizer(
        "name",
        pattern=r"(\p{Lu}(?<!\p{L}.)\p{Ll}++)(?<!Dear|Mr|Mrs|Ms|Dr|Herr|Frau) (?!\1\b)\p{Lu}\p{Ll}++",
        hint=" ",
        shape=_vote_sql(against="length(value) > 40"),
        gazetteer=_vote_sql(_matches_sql(f"^{_regex_alternation(GIVEN_NAMES)} ")),
        cues="dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
    ),
)

RECOGNIZERS = (*STRICT_RECOGNIZERS, *LOOSE_RECOGNIZERS)
