"""Personal data in text: how each kind is found, and what a made-up value of the same kind and format looks like.

All functions take and return columns of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    concat,
    concat_ws,
    conv,
    element_at,
    left,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from millwatch.functions import let

# Common given names by script and gender. Names that are also everyday words are left out.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Hannah Isabel
        Jennifer Jessica Julia Katharina Laura Linda Lucía Maria Marie Mary Monika Nathalie Olivia Sarah Sophie
        Susan""",
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Antonio Carlos Daniel David François Hans Jacques James Javier John
        José Joseph Juan Jürgen Klaus Luis Michael Nicolas Paul Peter Philippe Pierre Richard Robert Thomas William""",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.|Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora)"
# Endings by which Slavic and Greek surnames show gender.
_GENDERED_ENDING = r"(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ová|ova|eva|skaya|ska|ski|sky|ov|ev|ου|ος|ης|ας)$"

# A character of the class on the left is replaced by one of those on the right. The first class that fits counts.
_ALPHABETS_BY_CHAR_CLASS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    "[a-z]": "bcdfghjklmnprstvwz",
    r"\p{IsLatin}": "áàâäéèêíóôöúü",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡郭何林高罗",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


class EntityPattern(NamedTuple):
    """Patterns for what leads up to a value and stays as it is, and for the value."""

    lead: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
# An address with "::" for its zeros. Its first group is full and has a digit, which tells it from a name in code.
_COMPRESSED_IPV6 = rf"(?=[a-fA-F]{{0,3}}\d)\p{{XDigit}}{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
# What is left of a group of an IPv6 address without its leading zeros.
_SIGNIFICANT_HEX = r"[1-9a-fA-F]\p{XDigit}*"
_SECRET_LABEL = r"(?i:(?:[a-z]{1,12}_){0,3}(?:token|secret|password|passwd|api_?key|access_key|secret_key))"
ENTITY_PATTERNS = {
    "email": EntityPattern(
        "",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,8}\.[A-Za-z]{2,}",
    ),
    "secret": EntityPattern(
        rf"""{_SECRET_LABEL}["']? ?[=:] ?["']?|Bearer """,
        r"(?=[\w+/-]{0,99}\d)[\w+/-]{8,}+",
    ),
    "api_key": EntityPattern(
        "AKIA|ASIA|gh[opsu]_|sk-|[ps]k_live_|xox[abp]-", r"[\w-]{16,}+"
    ),
    "iban": EntityPattern("", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
    "card": EntityPattern(
        "", r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
    ),
    "ssn": EntityPattern("", r"\d{3}-\d\d-\d{4}"),
    "ipv4": EntityPattern("", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": EntityPattern("", rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_COMPRESSED_IPV6}"),
    "phone": EntityPattern(
        r"\+\d{1,3}[ .-]|\+[17]|\+\d\d|(?=\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})",
        r"\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}|(?=(?:[ ().-]{0,2}\d){7})(?:\(\d{1,4}\) ?)?\d{1,12}(?:[ .-]\d{2,8}){0,4}",
    ),
}
GIVEN_NAME, SURNAME = "given_name", "surname"
# In these kinds only letters and digits matter, and each mention keeps its own grouping of them.
_KINDS_WITH_SEPARATORS = ("iban", "card", "ssn", "phone")
_CASE_SENSITIVE_KINDS = ("secret", "api_key")

_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}])"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_NAME_PART = f"{_CAPITALISED_WORD}{_WORD_END}"
# A name ends with its capitalised parts or at the next person's title. The repetition is possessive, since Java would
# otherwise recurse for each part and overflow its stack on a long run of capitalised words.
_PERSON = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:{_TITLE} ){{1,3}}+|(?=(?:{'|'.join(_ALL_GIVEN_NAMES)})[ -]\p{{Lu}}\p{{Ll}}))"
    rf"({_NAME_PART}(?:[ -](?!{_TITLE} {_NAME_PART}){_NAME_PART})*+)"
)


def build_mention_pattern(text: Column) -> Column:
    """The pattern of all possible mentions in this text.

    A person is known by a title, or by a listed given name before a surname. Each word of such a name is then a mention
    wherever it stands in the same text, also in capitals.
    """
    people = array_join(regexp_extract_all(text, lit(_PERSON), 1), " ")
    spellings = let(people, lambda names: concat_ws(" ", names, upper(names)))
    words = array_remove(array_distinct(split(spellings, "[ -]")), "")
    formats = "|".join(
        f"(?:{kind.lead})(?:{kind.value})" for kind in ENTITY_PATTERNS.values()
    )
    return concat(
        concat_ws("|", lit(f"{_WORD_START}(?:{formats}"), words), lit(f"){_WORD_END}")
    )


def parse_mention(match: Column) -> Column:
    """``kind``, ``lead`` and the value as ``written``."""

    def parts(kind: Column, lead: Column) -> Column:
        written = substring(match, F.length(lead) + 1, F.length(match))
        return struct(kind.alias("kind"), lead.alias("lead"), written.alias("written"))

    whole = {
        name: f"^({kind.lead})(?:{kind.value})$"
        for name, kind in ENTITY_PATTERNS.items()
    }
    cases = (
        (match.rlike(form), parts(lit(name), regexp_extract(match, form, 1)))
        for name, form in whole.items()
    )
    is_listed = lower(match).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    return _case_when(
        cases, parts(when(is_listed, GIVEN_NAME).otherwise(SURNAME), lit(""))
    )


def canonicalise_value(kind: Column, written: Column) -> Column:
    """What all spellings of an entity have in common; null for a number whose check digits are wrong."""
    compact = lower(regexp_replace(written, r"\W", ""))
    cases = (
        (kind == "card", when(_luhn_sum(compact) % 10 == 0, compact)),
        (kind == "iban", when(_iban_remainder(compact) == 1, compact)),
        (kind == "ipv6", _expand_ipv6(lower(written))),
        (kind.isin(*_KINDS_WITH_SEPARATORS), compact),
        (kind.isin(*_CASE_SENSITIVE_KINDS), written),
    )
    return _case_when(cases, lower(written))


def generate_surrogate(kind: Column, value: Column, seed: Column) -> Column:
    """A lower-case value of the kind, script and shape of the canonical ``value``, chosen by ``seed``."""
    cases = (
        (kind == "email", _scramble_before(value, r"\.[a-z]+$", seed)),
        (kind == SURNAME, _scramble_before(value, _GENDERED_ENDING, seed)),
        (
            kind == "ipv4",
            array_join(
                transform(
                    split(value, r"\."), lambda x, at: _generate_octet(x, seed, at)
                ),
                ".",
            ),
        ),
        (kind == "ipv6", _scramble_ipv6(value, seed)),
        (
            kind.isin(*_CASE_SENSITIVE_KINDS) & value.rlike(r"^[\p{XDigit}-]+$"),
            _scramble_hex(value, seed),
        ),
    )
    return _case_when(
        cases,
        let(
            _scramble(lower(value), seed),
            lambda noise: _apply_format_constraints(kind, value, noise),
        ),
    )


def apply_mention_format(kind: Column, written: Column, surrogate: Column) -> Column:
    """The surrogate with the grouping and the capitals of one mention."""

    def same_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    def refilled(pattern: str, parts: Column) -> Column:
        pieces = zip_with(
            split(written, pattern), parts, lambda gap, new: concat_ws("", gap, new)
        )
        return array_join(pieces, "")

    cases = (
        ((kind == GIVEN_NAME) & (written == upper(written)), upper(surrogate)),
        (
            kind.isin(*_KINDS_WITH_SEPARATORS),
            refilled(r"\w", _split_characters(surrogate)),
        ),
        (
            kind == "ipv6",
            refilled(
                _SIGNIFICANT_HEX,
                regexp_extract_all(surrogate, lit(_SIGNIFICANT_HEX), 0),
            ),
        ),
    )
    spelled = _case_when(cases, surrogate)
    return array_join(
        zip_with(_split_characters(written), _split_characters(spelled), same_case), ""
    )


def _case_when(cases: Iterable[tuple[Column, Column]], otherwise: Column) -> Column:
    choice = F
    for condition, result in cases:
        choice = choice.when(condition, result)
    return choice.otherwise(otherwise)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _pick_character(alphabet: str, *seed: Column) -> Column:
    return substring(
        lit(alphabet), pmod(xxhash64(*seed), lit(len(alphabet))).cast("int") + 1, 1
    )


def _scramble(
    text: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS_BY_CHAR_CLASS
) -> Column:
    """Replace every letter and digit by one of its own class."""

    def replace(character: Column, at: Column) -> Column:
        cases = (
            (character.rlike(form), _pick_character(pool, seed, at))
            for form, pool in alphabets.items()
        )
        return _case_when(cases, character)

    return array_join(transform(_split_characters(text), replace), "")


def _scramble_hex(text: Column, seed: Column) -> Column:
    return _scramble(text, seed, {r"\d": "0123456789", r"\p{XDigit}": "abcdef"})


def _scramble_before(text: Column, ending: str, seed: Column) -> Column:
    return concat(
        _scramble(regexp_replace(text, ending, ""), seed),
        regexp_extract(text, ending, 0),
    )


def _expand_ipv6(address: Column) -> Column:
    """An IPv6 address with its ``::`` written out, and without leading zeros."""
    zeros = repeat(lit("0:"), 8 - regexp_count(address, lit(_HEXTET)))
    return regexp_replace(
        F.replace(address, lit("::"), concat(lit(":"), zeros)), r"\b0+\B", ""
    )


def _scramble_ipv6(address: Column, seed: Column) -> Column:
    """Exactly the groups that were zero are zero again, so the result can be shortened in the same ways."""

    def group(old: Column, new: Column) -> Column:
        return when(old == "0", old).otherwise(regexp_replace(new, "^0", "1"))

    return array_join(
        zip_with(split(address, ":"), split(_scramble_hex(address, seed), ":"), group),
        ":",
    )


def _generate_octet(old: Column, *seed: Column) -> Column:
    """A number from 1 to 255 with as many digits as ``old``."""
    least, choices = (
        element_at(lit(values), F.length(old))
        for values in ([1, 10, 100], [9, 90, 156])
    )
    return (least + pmod(xxhash64(*seed), choices)).cast("string")


def _apply_format_constraints(kind: Column, value: Column, noise: Column) -> Column:
    """Give scrambled characters what their kind requires: card network, country, check digits, number ranges."""
    length = F.length(value)
    card = concat(left(value, lit(1)), substring(noise, 2, length - 2))
    account = concat(left(value, lit(2)), lit("00"), substring(noise, 5, length))
    phone_start = when(value.startswith("0"), "0").otherwise(
        translate(left(noise, lit(1)), "01", "23")
    )
    cases = (
        (
            kind == "card",
            concat(
                card, pmod(-_luhn_sum(concat(card, lit("0"))), lit(10)).cast("string")
            ),
        ),
        (
            kind == "iban",
            overlay(
                account, lpad((98 - _iban_remainder(account)).cast("string"), 2, "0"), 3
            ),
        ),
        (kind == "phone", overlay(noise, phone_start, 1)),
        (
            kind == "ssn",
            overlay(noise, translate(left(noise, lit(1)), "069", "123"), 1),
        ),
    )
    return _case_when(cases, noise)


def _luhn_sum(digits: Column) -> Column:
    def weigh(digit: Column, at: Column) -> Column:
        return (
            when(at % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    return aggregate(
        transform(_split_characters(reverse(digits)), weigh),
        lit(0),
        lambda total, part: total + part,
    )


def _iban_remainder(account: Column) -> Column:
    """The account as a number modulo 97, with its first four characters moved to the end and a to z as 10 to 35."""
    moved = concat(substring(account, 5, F.length(account)), left(account, lit(4)))
    numbers = transform(
        _split_characters(moved),
        lambda character: conv(character, 36, 10).try_cast("int"),
    )
    return aggregate(
        numbers,
        lit(0),
        lambda rest, x: (rest * when(x > 9, 100).otherwise(10) + x) % 97,
    )
