"""PII detection and format-preserving surrogate generation, using only column expressions.

A mention is a matched text span. It has an entity type (`kind`) and a normalized `value` shared by
all formats of that entity: `+1 (415) 555-0134` and `415-555-0134` both normalize to `4155550134`.
"""

import hmac
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    dayofyear,
    element_at,
    format_string,
    get,
    initcap,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trunc,
    try_element_at,
    upper,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma
        Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Edward
        François George Hans Henry James Javier John Joseph José Juan Jürgen Klaus Louis Luis Marco
        Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей
    """.split(),
}
# Honorifics that precede a name.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra г-н г-жа".split()
# English street suffixes.
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace"
# Context keywords that precede a date of birth.
_BIRTH_CUES = (
    "born|born on|date of birth|birth date|birthday|dob|geboren am|née? le|nacid[oa] el"
)

# Lowercase replacement alphabet for each script. Other scripts fall back to Latin.
_ALPHABETS = {
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": string.ascii_lowercase,
}
# Consonants, vowels and suffixes for synthetic surnames, by the original's script and gender.
_SURNAME_PARTS = {
    r"\p{IsCyrillic}[ая]$": (
        "бвгдзклмнпрст",
        "аеиоу",
        ["лова", "нова", "рева", "нина", "вская"],
    ),
    r"\p{IsCyrillic}": (
        "бвгдзклмнпрст",
        "аеиоу",
        ["лов", "нов", "рев", "нин", "вский"],
    ),
    r"\p{IsGreek}ς$": ("βγδκλμνπρστ", "αειο", ["πουλος", "κης", "δης"]),
    r"\p{IsGreek}": ("βγδκλμνπρστ", "αειο", ["πουλου", "κη", "δη"]),
    "": (
        "bcdfghklmnprstv",
        "aeiou",
        ["son", "ley", "man", "ton", "ner", "rez", "ni", "ll"],
    ),
}

_CREDENTIAL_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_NUMBER_END = r"(?!\d|\.\d)"
_CAPITALISED = r"\p{Lu}['’]?\p{L}++(?:-\p{Lu}\p{L}++)?"
# Entities identifiable by format alone. The first matching pattern takes precedence.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@[\p{L}\d-]++(?:\.[\p{L}\d-]++){1,8}",
    "secret": rf"{_CREDENTIAL_PREFIX}(?=[a-z-]{{0,20}}[A-Z\d])[A-Za-z\d_-]{{16,}}+",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)(?![\p{L}\d])",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_NUMBER_END}",
    "ipv6": rf"(?:{_HEXTET}+:){{2}}(?:(?:{_HEXTET}:){{5}}|(?:{_HEXTET}:){{0,4}}:"
    rf"(?:{_HEXTET}:){{0,4}}){_HEXTET}(?![\p{{L}}\d])",
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "card": rf"(?<!\d\.)[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}})"
    rf"{_NUMBER_END}",
    "phone": r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|\+\d(?:\)?[ -]?\(?\d){{8,14}}){_NUMBER_END}",
    "street": rf"[1-9]\d{{0,4}}+ (?:{_CAPITALISED} ){{1,3}}(?:{_STREET_TYPES})(?!\p{{L}})",
}
# Date formats as (regex, year-month-day replacement, datetime pattern). The first match takes
# precedence, so ambiguous slash-separated dates are parsed month first.
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3", "yyyy-MM-dd"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", "$3-$2-$1", "dd.MM.yyyy"),
    (r"(0?\d|1[0-2])/(\d\d?)/(\d{4})", "$3-$1-$2", "MM/dd/yyyy"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$2-$1", "dd/MM/yyyy"),
)
_YEAR = r"(?:19|20)\d\d"
_DATE = rf"(?:{_YEAR}-\d\d-\d\d|\d\d?[./]\d\d?[./]{_YEAR}){_NUMBER_END}"
_BIRTH_DATE = rf"(?={_DATE})(?<=(?<!\p{{L}})(?i:{_BIRTH_CUES}):? ){_DATE}"
_SECRET_KEY_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?"""
)
# The value in an assignment such as `password=...`. Unquoted values after a colon require a digit.
_ASSIGNED_SECRET = (
    r"""(?:(?<=[=:"'])|(?<=[=:] ))"""
    rf"""(?:(?<={_SECRET_KEY_NAME}(?:= ?|[=:] ?["']))|(?<={_SECRET_KEY_NAME}: ?)(?=\S{{0,63}}\d))"""
    r"""(?=\S{0,63}[\p{L}\d])[^\s"',;&]{6,}+"""
)
_GIVEN_NAME = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_TITLE = "(?:" + "|".join(_TITLES) + r")\.?"
# A known given name before a capitalised word, or a capitalised word after a given name or title.
_NAME = (
    rf"(?=\p{{Lu}})(?:(?=\p{{L}}++ \p{{Lu}}['’]?\p{{L}}){_GIVEN_NAME}(?= )"
    rf"|(?<=[\p{{L}}.] )(?!{_TITLE} )"
    rf"(?<=(?<!\p{{L}})(?=[\p{{Lu}}г])(?:{_GIVEN_NAME}|{_TITLE}(?: \p{{Lu}}\p{{L}}{{1,11}})?) )"
    rf"{_CAPITALISED})"
)
# The first lookbehind is implied by the second, but rejects most positions much more cheaply.
_WORD_START = r"(?<![a-z])(?<![\p{L}\d_])"
# No entity pattern starts with a plain word, so one lookahead skips all alternatives there.
_STRUCTURED_ENTITY = rf"(?!\p{{L}}\p{{Ll}}*+[.,]?\s)(?:{'|'.join(_ENTITY_PATTERNS.values())}|{_BIRTH_DATE})"

# Matches every mention. Group 1 captures assigned secrets and group 2 captures names.
MENTION_PATTERN = (
    rf"{_WORD_START}(?=\S)(?:({_ASSIGNED_SECRET})|{_STRUCTURED_ENTITY}|({_NAME}))"
)
# Low-cardinality kinds are permuted rather than sampled, as a large corpus contains every value.
PERMUTED_KINDS = ("birth_date", "given_name")

# These prefixes are preserved because they identify the format rather than the person.
_PRESERVED_PREFIXES = {
    "phone": r"^(?:\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)|1(?=[ .(-]))",
    "secret": f"^{_CREDENTIAL_PREFIX}(?=.{{16}})",
}
# Kinds whose separators are formatting only and are stripped during normalization.
_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")


def build_mention_pattern(text: Column) -> Column:
    """Extend `MENTION_PATTERN` to match standalone occurrences of the names detected in `text`."""
    names = array_distinct(
        array_remove(regexp_extract_all(text, lit(MENTION_PATTERN), 2), "")
    )
    alternatives = array_join(array_append(sort_array(names, asc=False), "(?!)"), "|")
    standalone_pattern = format_string(
        rf"|{_WORD_START}(?=\p{{Lu}})(?:%s)(?!\p{{L}})", alternatives
    )
    return concat(lit(MENTION_PATTERN), standalone_pattern)


def classify_mention(mention: Column, is_assigned_secret: Column) -> Column:
    """Return the kind of a `MENTION_PATTERN` match, or null for an invalid checksum or date."""
    stripped = _strip_separators(mention)
    checks = {
        "card": _luhn_sum(stripped) % 10 == 0,
        "iban": _iban_remainder(stripped) == 1,
    }
    kind = when(is_assigned_secret, "secret")
    for name, pattern in _ENTITY_PATTERNS.items():
        validated_kind = when(checks.get(name, lit(True)), name)
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), validated_kind)
    kind = kind.when(
        mention.rlike(f"^{_DATE}$"),
        when(_parse_date(mention).isNotNull(), "birth_date"),
    )
    return kind.when(mention.rlike(f"^{_GIVEN_NAME}$"), "given_name").otherwise(
        "surname"
    )


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical value shared by all mentions of the same entity."""
    return (
        when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            _strip_separators(_strip_prefix(kind, mention)),
        )
        .when(kind == "secret", _strip_prefix(kind, mention))
        .when(kind == "birth_date", _parse_date(mention).cast("string"))
        .otherwise(lower(mention))
    )


def format_like_mention(kind: Column, mention: Column, value: Column) -> Column:
    """Format `value` with the prefix, separators and casing of `mention`."""
    date = value.try_cast("date")
    formatted_dates = {
        f"^{pattern}$": date_format(date, fmt) for pattern, _, fmt in _DATE_FORMATS
    }
    return concat(
        _extract_prefix(kind, mention),
        when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            _apply_format(value, _strip_prefix(kind, mention)),
        )
        .when(kind == "birth_date", _case_when(mention.rlike, formatted_dates))
        .when((kind == "secret") | (mention == lower(mention)), value)
        .when(mention == upper(mention), upper(value))
        .otherwise(initcap(value)),
    )


def generate_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a keyed surrogate of the same kind and format, using a new seed per attempt."""

    def generate_from_seed(seed: Column) -> Column:
        randomized = _randomize_characters(value, seed)
        tld = regexp_extract(value, r"\.[^.]*$", 0)
        email_without_tld = left(randomized, length(value) - length(tld))
        surname = _generate_surname(value, seed, syllables=2 + attempt // 2)
        surrogates = {
            "email": concat(email_without_tld, tld),
            "card": _generate_card(value, randomized),
            "iban": _generate_iban(value, randomized),
            "ipv4": _generate_ipv4(value, seed),
            "given_name": _lookup(value, _build_given_name_mapping(key)),
            "surname": surname,
            "street": _generate_street(value, seed, surname),
            "birth_date": _shift_date_within_year(value.try_cast("date"), key).cast(
                "string"
            ),
        }
        return _case_when(kind.eqNullSafe, surrogates).otherwise(randomized)

    return _evaluate_once(
        _seed(kind, value, key, f"attempt {attempt}"), generate_from_seed
    )


def hashed_placeholder(kind: Column, value: Column, key: str) -> Column:
    """Return a keyed hash placeholder such as `[ipv4-9f2c...]`, long enough to avoid collisions."""
    return format_string(
        "[%s-%s]", kind, substring(_seed(kind, value, key, "label"), 1, 32)
    )


def _seed(kind: Column, value: Column, key: str, purpose: str) -> Column:
    derived_key = hmac.digest(key.encode(), purpose.encode(), "sha256").hex()
    return sha2(concat_ws(":", lit(derived_key), kind, value), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it per character."""
    return transform(array(value), func)[0]


def _case_when(
    predicate: Callable[[str], Column], cases: Mapping[str, Column]
) -> Column:
    """Build a CASE WHEN expression that selects the first case whose key satisfies `predicate`."""
    (key, result), *remaining = cases.items()
    expr = when(predicate(key), result)
    for key, result in remaining:
        expr = expr.when(predicate(key), result)
    return expr


def _lookup(key: Column, table: Mapping[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(table)), lit([*table.values()])), key
    )


def _extract_prefix(kind: Column, mention: Column) -> Column:
    prefixes = {
        name: regexp_extract(mention, pattern, 0)
        for name, pattern in _PRESERVED_PREFIXES.items()
    }
    return _case_when(kind.eqNullSafe, prefixes).otherwise("")


def _strip_prefix(kind: Column, mention: Column) -> Column:
    return substr(mention, length(_extract_prefix(kind, mention)) + 1)


def _strip_separators(mention: Column) -> Column:
    return regexp_replace(mention, r"[^A-Z\d]", "")


def _apply_format(value: Column, template: Column) -> Column:
    """Replace the letters and digits in `template` with those of `value`, in order."""

    def fill(character: Column, position: Column) -> Column:
        value_pos = length(_strip_separators(left(template, position + 1)))
        return when(_strip_separators(character) == "", character).otherwise(
            substr(value, value_pos, lit(1))
        )

    return array_join(transform(split(template, ""), fill), "")


def _random_int(seed: Column, position: Column, upper_bound: Column) -> Column:
    """Return a pseudorandom integer in `[0, upper_bound)`, independent for each position."""
    digest = sha2(concat_ws(":", seed, position), 256)
    return (conv(substring(digest, 1, 12), 16, 10).cast("long") % upper_bound).cast(
        "int"
    )


def _random_choice(seed: Column, position: int, choices: Sequence[str]) -> Column:
    options = split(lit(" ".join(choices)), " ")
    return get(options, _random_int(seed, lit(position), lit(len(choices))))


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving script and case. Hex values remain valid hex."""

    def randomize(is_hex: Column) -> Column:
        def replace(character: Column, position: Column) -> Column:
            letters = _case_when(
                character.rlike, {k: lit(v) for k, v in _ALPHABETS.items()}
            )
            alphabet = (
                when(character.rlike(r"\d"), string.digits)
                .when(is_hex & (character != ":"), "abcdef")
                .otherwise(letters)
            )
            sampled = substr(
                alphabet, _random_int(seed, position, length(alphabet)) + 1, lit(1)
            )
            cased = when(character == lower(character), sampled).otherwise(
                upper(sampled)
            )
            return coalesce(cased, character)

        return array_join(transform(split(value, ""), replace), "")

    return _evaluate_once(value.rlike(r"^[\p{XDigit}:]+$"), randomize)


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    weighted_digits = transform(split(reverse(digits), ""), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda total, digit: total + digit)


def _iban_remainder(iban: Column) -> Column:
    def step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), step)


def _generate_card(value: Column, randomized: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit (the card network)."""
    body = concat(substring(value, 1, 1), substr(randomized, lit(2), length(value) - 2))
    return concat(
        body, pmod(-_luhn_sum(concat(body, lit("0"))), lit(10)).cast("string")
    )


def _generate_iban(value: Column, randomized: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = substring(value, 1, 2)
    account = substr(randomized, lit(5))
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    def replace(octet: Column, position: Column) -> Column:
        lower_bound = element_at(lit([1, 10, 100]), length(octet))
        range_size = least(lower_bound * 10, lit(255)) - lower_bound
        return (lower_bound + _random_int(seed, position, range_size)).cast("string")

    return array_join(transform(split(value, r"\."), replace), ".")


def _parse_date(mention: Column) -> Column:
    normalized_dates = {
        f"^{pattern}$": regexp_replace(mention, pattern, replacement)
        for pattern, replacement, _ in _DATE_FORMATS
    }
    return _case_when(mention.rlike, normalized_dates).try_cast("date")


def _shift_date_within_year(date: Column, key: str) -> Column:
    """Apply a keyed cyclic shift within the year, preserving birth year and avoiding collisions."""
    year_start = trunc(date, "year")
    n_days = datediff(add_months(year_start, 12), year_start)
    seed = _seed(lit("birth_date"), year_start.cast("string"), key, "rotation")
    return date_add(
        year_start, (dayofyear(date) + _random_int(seed, lit(0), n_days - 1)) % n_days
    )


def _generate_street(value: Column, seed: Column, name: Column) -> Column:
    """Generate a street address with the same house number length and street suffix."""
    lower_bound = F.pow(lit(10), length(substring_index(value, " ", 1)) - 1).cast("int")
    house_number = lower_bound + _random_int(seed, lit(-1), 9 * lower_bound)
    return concat_ws(" ", house_number, name, substring_index(value, " ", -1))


def _generate_surname(value: Column, seed: Column, syllables: int) -> Column:
    surnames = {
        pattern: concat(
            *(
                _random_choice(seed, i, part)
                for i, part in enumerate([*alphabets * syllables, suffixes])
            )
        )
        for pattern, (*alphabets, suffixes) in _SURNAME_PARTS.items()
    }
    return _case_when(value.rlike, surnames)


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name group: one-to-one, with no fixed points."""
    mapping = {}
    for group in GIVEN_NAMES.values():
        names = [name.lower() for name in group]
        names.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        mapping.update(zip(names, names[1:] + names[:1]))
    return mapping
