"""Column expressions that generate seeded surrogates matching the original value's kind, script, gender and format."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fairstars.llm.entities import GIVEN_NAMES, KEY_FORMATS, STREET_WORDS
from fairstars.llm.support.expressions import bind, case_when


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet (lowercase or caseless) for each character class. The first matching class is used.
ALPHABETS = {
    r"\p{N}": string.digits,
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsArabic}": _char_range("ب", "غ"),
    r"\p{IsHan}": _char_range("一", "乿"),
    r"\p{L}": string.ascii_lowercase,
}
# Components of synthetic names: consonants, vowels, and suffixes for female given, male given and family names.
NAME_PARTS = {
    "Latin": (
        "bdfgklmnprstv",
        "aeiou",
        {"female": "a ina ella", "male": "o an us", "family": "son ley ton berg ez"},
    ),
    "Cyrillic": (
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": "ина ана ия", "male": "им ан ор", "family": "енко ич ук"},
    ),
    "Greek": (
        "βγδκλμνπρστ",
        "αειο",
        {"female": "ία ίνα ούλα", "male": "ίων έας ίνος", "family": "όγλου"},
    ),
}
# Family name suffixes that indicate gender and are therefore preserved in the surrogate.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ος ης ας ου"


def draw(
    kind: Column,
    value: Column,
    gender: Column,
    seed: Column,
    prefer_listed: bool,
    extra_length: int,
) -> Column:
    """Generate a surrogate for a canonical ``value``, also in canonical form.

    If ``prefer_listed`` is set, a name in ``GIVEN_NAMES`` is replaced with another listed name. An unlisted name is
    treated as a given name if it has a ``gender``, and as a family name otherwise. ``extra_length`` lengthens the
    result, or lifts the octet width constraint for IPv4, for use when the original format has no unused values left.
    """
    template = concat(value, lit("0" * extra_length))
    country_digits = when(value.rlike("^[17]"), 1).otherwise(2)
    tld = regexp_extract(value, r"\.[^.]*$", 0)
    email_template = concat(
        lit("x" * extra_length), left(value, length(value) - length(tld))
    )
    key_prefix = regexp_extract(value, f"^(?:{'|'.join(KEY_FORMATS)})", 0)
    surrogate_by_kind = {
        ("name",): _surrogate_name(value, gender, seed, prefer_listed, extra_length),
        ("street",): _surrogate_street(value, seed, extra_length),
        ("email",): concat(_scramble(email_template, seed), tld),
        ("ipv4",): _surrogate_ipv4(value, seed, keep_widths=not extra_length),
        ("phone",): _scramble(template, seed, keep=country_digits),
        ("card",): bind(
            _scramble(left(template, length(template) - 1), seed, keep=1),
            _with_luhn_digit,
        ),
        ("iban",): bind(_scramble(template, seed, keep=4), _with_iban_check),
        ("access_key",): bind(
            length(key_prefix), lambda keep: _scramble(template, seed, keep)
        ),
    }
    return case_when(kind, surrogate_by_kind, otherwise=_scramble(template, seed))


def format_surrogate(
    kind: Column, mention: Column, value: Column, surrogate: Column
) -> Column:
    """Format a canonical ``surrogate`` to match the case and separators of a ``mention`` of ``value``."""
    capitalized = replace(
        initcap(replace(surrogate, lit("-"), lit(" "))), lit(" "), lit("-")
    )
    uppercased = when(
        (mention == upper(mention)) & (mention != value), upper(surrogate)
    )
    formatted_by_kind = {
        ("name",): uppercased.otherwise(capitalized),
        ("email", "ipv6"): uppercased.otherwise(surrogate),
        ("card", "iban", "social_security", "phone"): _restore_separators(
            mention, value, surrogate
        ),
    }
    return case_when(kind, formatted_by_kind, otherwise=surrogate)


def _number(upper_bound: Column | int, *seeds: Column) -> Column:
    return pmod(xxhash64(*seeds), lit(upper_bound)).cast("int")


def _pick_character(alphabet: str, *seeds: Column) -> Column:
    return substring(lit(alphabet), _number(len(alphabet), *seeds) + 1, 1)


def _word(words: str, *seeds: Column) -> Column:
    return split(lit(words), " ")[_number(len(words.split()), *seeds)]


def _scramble(text: Column, seed: Column, keep: Column | int = 0) -> Column:
    """Replace each letter and digit after the first ``keep`` characters with one of the same class and case."""

    def replace_char(char: Column, index: Column, is_hex: Column) -> Column:
        choices = [
            when(char.rlike(pattern), _pick_character(alphabet, seed, index))
            for pattern, alphabet in ALPHABETS.items()
        ]
        hex_letter = when(
            is_hex & char.rlike("[a-fA-F]"), _pick_character("abcdef", seed, index)
        )
        replacement = coalesce(hex_letter, *choices, char)
        return (
            when(index < keep, char)
            .when(char == lower(char), replacement)
            .otherwise(upper(replacement))
        )

    def replace_all(is_hex: Column) -> Column:
        return array_join(
            transform(
                split(text, ""), lambda char, index: replace_char(char, index, is_hex)
            ),
            "",
        )

    return bind(text.rlike("^[0-9a-fA-F:-]+$"), replace_all)


def _surrogate_ipv4(value: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        magnitude = length(octet) - 1
        minimum, count = (
            (lit([1, 10, 100])[magnitude], lit([9, 90, 155])[magnitude])
            if keep_widths
            else (1, 254)
        )
        return (minimum + _number(count, seed, index)).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), apply_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _with_iban_check(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    numbers = transform(
        split(concat(account, country, lit("00")), ""), lambda char: conv(char, 36, 10)
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, x: concat(acc.cast("string"), x).cast("int") % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_stem(script: str, seed: Column, extra_length: int) -> Column:
    consonants, vowels, _ = NAME_PARTS[script]
    alphabets = [consonants, vowels] * (2 + extra_length) + [consonants]
    return concat(
        *[
            _pick_character(alphabet, seed, lit(index))
            for index, alphabet in enumerate(alphabets)
        ]
    )


def _surrogate_street(value: Column, seed: Column, extra_length: int) -> Column:
    """Replace the street name and house number, preserving digit count, street type, particles and punctuation."""

    def replace_word(word: Column, index: Column) -> Column:
        word_seed = concat(seed, index.cast("string"))
        minimum = F.pow(lit(10), length(word) - 1).cast("int")
        house_number = (minimum + _number(9 * minimum, word_seed)).cast("string")
        street_suffix = regexp_extract(word, f"(?:{STREET_WORDS['German']})$", 0)
        name = concat(
            initcap(_generate_stem("Latin", word_seed, extra_length)), street_suffix
        )
        is_name = word.rlike(rf"^(?!(?:{'|'.join(STREET_WORDS.values())})$)\p{{Lu}}")
        return (
            when(word.rlike(r"^\d"), house_number).when(is_name, name).otherwise(word)
        )

    return array_join(transform(split(value, "(?=[ ,])|(?<= )"), replace_word), "")


def _surrogate_name(
    value: Column,
    title_gender: Column,
    seed: Column,
    prefer_listed: bool,
    extra_length: int,
) -> Column:
    def generate_name(script: str, part: Column, part_seed: Column) -> Column:
        stem, (*_, suffixes) = (
            _generate_stem(script, part_seed, extra_length),
            NAME_PARTS[script],
        )
        given_names = [
            when(
                array_contains(split(lit(names.lower()), " "), part),
                (
                    _word(names.lower(), part_seed)
                    if prefer_listed
                    else concat(stem, _word(suffixes[gender], part_seed))
                ),
            )
            for (name_script, gender), names in GIVEN_NAMES.items()
            if name_script == script
        ]
        original_suffix = regexp_substr(
            part, lit(f"(?:{'|'.join(GENDERED_ENDINGS.split())})$")
        )
        gender_suffixes = [
            when(title_gender == gender, _word(suffixes[gender], part_seed))
            for gender in ("female", "male")
        ]
        return coalesce(
            *given_names,
            concat(
                stem,
                coalesce(
                    *gender_suffixes,
                    original_suffix,
                    _word(suffixes["family"], part_seed),
                ),
            ),
        )

    def replace_part(part: Column, index: Column) -> Column:
        part_seed = concat(seed, index.cast("string"))
        choices = [
            when(
                part.rlike(rf"\p{{Is{script}}}"), generate_name(script, part, part_seed)
            )
            for script in NAME_PARTS
        ]
        return coalesce(
            *choices, _scramble(concat(part, lit("x" * extra_length)), part_seed)
        )

    return array_join(transform(split(value, "-"), replace_part), "-")


def _restore_separators(mention: Column, value: Column, surrogate: Column) -> Column:
    """Insert the separators from ``mention`` into ``surrogate``, dropping any prefix that the mention omits."""
    separators = split(mention, "[0-9A-Z]")
    trimmed = substr(surrogate, length(value) - size(separators) + 2)
    return array_join(
        zip_with(
            separators, split(trimmed, ""), lambda sep, char: concat_ws("", sep, char)
        ),
        "",
    )
