"""Detect PII and credentials in text using Spark regular expressions.

Most entity types are detected by format. Person names are detected from a title, an introductory phrase, or a known
given name followed by another capitalized word. Each word of a detected name is then matched throughout that document.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from fairstars.llm.support.expressions import bind, case_when

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth Emily Emma Fatima "
    "Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Maria Marie Mary Monika Olivia Patricia Priya Sabine "
    "Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David François Hans Jacques James Javier John José "
    "Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan "
    "Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Αναστασία Βασιλική Δήμητρα Ελένη Μαρία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Gendered and gender-neutral titles that precede a name.
GENDERED_TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία",
    "male": "Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος",
}
ACADEMIC_TITLES = "Dr|Prof"
# Self-introduction phrases that precede a name.
INTRODUCTIONS = "[Mm]y name is|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут"
# Street types by language. The German ones are suffixes attached directly to the street name.
STREET_WORDS = {
    "English": "Street|Avenue|Road|Boulevard|Lane|Drive",
    "French": "rue|avenue|boulevard",
    "German": "straße|strasse|gasse|allee|platz|weg",
    "Spanish": "Calle|Avenida|Plaza",
}
# Prefix and body patterns for JWTs and the API keys of well-known services.
KEY_FORMATS = {
    "AKIA|ASIA": "[0-9A-Z]{16}",
    "AIza": "[0-9A-Za-z_-]{35}",
    "gh[pousr]_": "[0-9A-Za-z]{36,255}",
    "xox[abp]-": "[0-9A-Za-z-]{20,255}",
    "[sr]k_live_": "[0-9A-Za-z]{16,255}",
    "eyJ": r"[0-9A-Za-z_-]{8,4096}+(?:\.[0-9A-Za-z_-]{8,4096}+){2}",
}

START_BOUNDARY = r"(?<![\p{L}\p{N}])"
END_BOUNDARY = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = "[0-9A-Fa-f]{1,4}"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
# A trailing house number must not be the prefix of a longer number.
_LAST_NUMBER = r"\d{1,4}(?![.-]\d| \d{3,4}[ .-]\d)"
_STREETS = [
    rf"\d{{1,5}} (?:{_NAME} ){{1,3}}(?:{STREET_WORDS['English']})",
    rf"\d{{1,4}},? (?:{STREET_WORDS['French']}) (?:d[eu]s? (?:la )?)?{_NAME}(?: {_NAME})?",
    rf"(?=\p{{Lu}}\p{{Ll}}{{4,40}}+ \d)\p{{L}}+(?:{STREET_WORDS['German']}) {_LAST_NUMBER}",
    rf"(?:{STREET_WORDS['Spanish']}) (?:del? (?:la )?)?{_NAME}(?: {_NAME})?,? {_LAST_NUMBER}",
]

# Repeated groups are bounded because Java's regex engine recurses on each repetition. The first matching format wins.
LETTER_FORMATS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "access_key": "|".join(
        f"(?:{prefix}){body}" for prefix, body in KEY_FORMATS.items()
    ),
    "street": rf"(?=[\p{{Lu}}\d])(?:{'|'.join(_STREETS)})",
    "iban": r"[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: \d[0-9A-Z]{3}){2,6}(?: \d{1,3})?)",
    "ipv6": rf"[0-9A-Fa-f]{{4}}(?=:)(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{0,5}}:(?::{HEXTET}){{1,6}})",
}
NUMBER_FORMATS = {
    "ipv4": rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
}
FORMATS = LETTER_FORMATS | NUMBER_FORMATS
# A value assigned to a credential keyword. The cheap first lookbehind rejects most words before the second runs.
SECRET = (
    r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?)"""
    r"[0-9A-Za-z][0-9A-Za-z_+/.!@#$%^&*-]{6,4094}[0-9A-Za-z]"
)
# The body of a PEM-encoded private key.
PRIVATE_KEY = r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[0-9A-Za-z+/\r\n]{31,}[0-9A-Za-z]"

_TITLE = rf"(?:{'|'.join(GENDERED_TITLES.values())}|{ACADEMIC_TITLES})\.? "
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
# Group 2 captures the name. A given name followed by itself does not count as a full name.
_PERSON = (
    rf"(?:(?:{INTRODUCTIONS}) (?!{_TITLE})|(?=\p{{Lu}}\p{{Ll}}{{1,15}}+\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}|(?=({_GIVEN_NAME}) (?!\1{END_BOUNDARY}){_NAME}{END_BOUNDARY})))({_NAME}(?: {_NAME})?)"
)
_NUMBER = rf"(?=[+(\d])(?<!\d\.)(?:{'|'.join(NUMBER_FORMATS.values())})"
_FORMATTED = "|".join([SECRET, PRIVATE_KEY, *LETTER_FORMATS.values(), _NUMBER])


def has_entity(text: Column) -> Column:
    return text.rlike(f"{START_BOUNDARY}(?:{_FORMATTED}|{_PERSON}){END_BOUNDARY}")


def split_on_entities(text: Column) -> Column:
    """Split text into a struct of n entity ``mentions`` and the n + 1 ``gaps`` around them."""
    person_names = regexp_extract_all(
        text, lit(START_BOUNDARY + _PERSON + END_BOUNDARY), 2
    )
    variants = flatten(
        transform(
            person_names, lambda name: split(concat_ws(" ", name, upper(name)), " ")
        )
    )
    sorted_variants = sort_array(array_distinct(variants), asc=False)
    return bind(
        concat(
            lit(f"{START_BOUNDARY}(?:"),
            concat_ws("|", lit(_FORMATTED), sorted_variants),
            lit(f"){END_BOUNDARY}"),
        ),
        lambda pattern: struct(
            regexp_extract_all(text, pattern, 0).alias("mentions"),
            split(text, pattern).alias("gaps"),
        ),
    )


def extract_mentions(split_text: Column) -> Column:
    """Return each ``mention``, its preceding ``gap`` length, and the ``gender`` implied by a given name's title."""
    mentions = split_text["mentions"]
    gaps = split_text["gaps"]

    def annotate_mention(mention: Column, index: Column) -> Column:
        starts_full_name = (gaps[index + 1] == " ") & get(mentions, index + 1).rlike(
            f"^{_NAME}$"
        )
        title_genders = [
            when(
                gaps[index].rlike(
                    rf"{START_BOUNDARY}(?:{titles})\.? (?:(?:{ACADEMIC_TITLES})\.? ){{0,2}}\z"
                ),
                gender,
            )
            for gender, titles in GENDERED_TITLES.items()
        ]
        gender = when(starts_full_name, coalesce(*title_genders))
        return struct(
            mention.alias("mention"),
            length(gaps[index]).alias("gap"),
            gender.alias("gender"),
        )

    return transform(mentions, annotate_mention)


def majority_gender(gender: Column) -> Column:
    """Aggregate a name's mentions to the most frequent gender, or null on a tie."""
    n_female = count_if(gender == "female")
    n_male = count_if(gender == "male")
    return when(n_female > n_male, "female").when(n_male > n_female, "male")


def classify_mention(mention: Column) -> Column:
    """Return the entity type: a key of ``FORMATS``, ``name``, or ``secret`` if nothing else matches."""
    patterns = FORMATS | {"name": rf"{_NAME}|[\p{{Lu}}'-]+"}
    return coalesce(
        *[
            when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in patterns.items()
        ],
        lit("secret"),
    )


def canonicalize(kind: Column, mention: Column) -> Column:
    """Normalize case and separators so that mentions of the same entity compare equal."""
    compact = regexp_replace(mention, "[^0-9A-Z]", "")
    # Phone numbers without a country code are treated as North American.
    with_country_code = when(
        ~mention.startswith("+") & (length(compact) == 10), concat(lit("1"), compact)
    )
    canonical_forms = {
        ("email", "ipv6", "name"): lower(mention),
        ("card", "iban", "social_security"): compact,
        ("phone",): with_country_code.otherwise(compact),
    }
    return case_when(kind, canonical_forms, otherwise=mention)
