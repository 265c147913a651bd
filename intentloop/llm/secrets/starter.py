"""Synthetic labelled findings for bootstrapping training until a team has its own reviewed data.

All values are generated from a hash; none is or ever was a real credential.
"""

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from intentloop.llm.secrets.candidates import DICTIONARY


class _ValueTemplate(NamedTuple):
    """Template that joins `least` to `most` samples of `parts` into the format string `frame`."""

    parts: list[str] | str
    least: int
    most: int
    frame: str = "%s"


_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_BASE64 = _LETTERS_AND_DIGITS + "+/"
_SYLLABLES = [consonant + vowel for consonant in "bdhlmnrst" for vowel in "aeiou"]

_RANDOM_VALUES = [
    _ValueTemplate("0123456789abcdef", 10, 64),
    _ValueTemplate(_LETTERS_AND_DIGITS, 12, 48),
    _ValueTemplate(string.ascii_uppercase + string.digits, 16, 40),
    _ValueTemplate(_BASE64, 20, 86, "%s=="),
    _ValueTemplate(string.digits + "a", 12, 32),
]
_PASSWORDS = [
    _ValueTemplate(_LETTERS_AND_DIGITS + "!#*@^", 8, 16),
    _ValueTemplate(_SYLLABLES, 3, 5, "%s42"),
    _ValueTemplate(_SYLLABLES, 2, 4, "A%s2019!"),
]
_TOKENS = [
    _ValueTemplate(string.ascii_uppercase + "234567", 16, 16, "AKIA%s"),
    _ValueTemplate(string.ascii_uppercase + string.digits, 16, 16, "ASIA%s"),
    _ValueTemplate(string.ascii_uppercase, 16, 16, "AKIA%s"),
    _ValueTemplate(string.ascii_letters, 20, 26, "glpat-%s"),
    _ValueTemplate(_LETTERS_AND_DIGITS, 36, 36, "ghp_%s"),
    _ValueTemplate(_LETTERS_AND_DIGITS, 24, 32, "sk_live_%s"),
    _ValueTemplate(_LETTERS_AND_DIGITS, 40, 100, "sk-%s7"),
    _ValueTemplate(string.ascii_letters, 34, 34, "hf_%s"),
    _ValueTemplate("0123456789abcdef", 32, 48, "sk-%s7"),
    _ValueTemplate(_LETTERS_AND_DIGITS + "-", 24, 50, "xoxb-%s"),
    _ValueTemplate(
        _BASE64, 64, 300, "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
    ),
]
_DUMMY_TOKENS = [
    _ValueTemplate("X", 16, 16, "AKIA%s"),
    _ValueTemplate(string.ascii_uppercase + "234567", 9, 9, "AKIA%sEXAMPLE"),
    _ValueTemplate("x", 36, 36, "ghp_%s"),
    _ValueTemplate("0", 24, 32, "sk_live_%s"),
]
_PLACEHOLDERS = [
    _ValueTemplate(DICTIONARY, 1, 3),
    _ValueTemplate(DICTIONARY, 1, 2, "%sme"),
    _ValueTemplate([f"_{word}" for word in DICTIONARY], 1, 3, "your%s"),
    _ValueTemplate([f"_{word.upper()}" for word in DICTIONARY], 1, 3, "MY%s"),
    _ValueTemplate([word.upper() for word in DICTIONARY + _SYLLABLES], 1, 3, "${%s}"),
    _ValueTemplate(DICTIONARY + _SYLLABLES, 2, 3, "<%s>"),
    _ValueTemplate([f".{word}" for word in DICTIONARY], 1, 3, "os%s("),
    _ValueTemplate("x", 6, 32),
    _ValueTemplate("*", 6, 32),
]
_BENIGN_VALUES = [
    _ValueTemplate(_SYLLABLES, 3, 12),
    _ValueTemplate(string.digits, 6, 24),
    _ValueTemplate([f"-{number:02}" for number in range(1, 13)], 2, 2, "2024%sT10"),
    _ValueTemplate([f"{word}/" for word in DICTIONARY], 3, 6, "%s2024"),
    _ValueTemplate([word.title() for word in DICTIONARY], 3, 6, "%sV2"),
]

_CREDENTIAL_PREFIXES = [
    "password=",
    "DB_PASSWORD: ",
    'token = "',
    "api_key='",
    '"client_secret": "',
]
_CREDENTIAL_PREFIXES += [
    "export ACCESS_TOKEN=",
    "Authorization: Bearer ",
    "postgres://app:",
]
_DIGEST_PREFIXES = [
    "commit ",
    "sha256: ",
    "checksum=",
    'etag: "',
    "request_id=",
    '"hash": "',
]
_DIGEST_PREFIXES += ["public_key=", "cache_key: ", "token_id=", "password_hash: "]
_COMPOUND_NAME_PREFIXES = [
    "SECRET_KEY_BASE=",
    "PASSWORD_PROD=",
    "token_value: ",
    'auth_setting = "',
]
_SENTENCE_PREFIXES = ["my password is ", "Here is the key: ", "and our secret: "]
_NEUTRAL_PREFIXES = ["", "and then ", "see the\n", "name=", "title: ", 'colour = "']
_MIXED_PREFIXES = _CREDENTIAL_PREFIXES + _DIGEST_PREFIXES + _NEUTRAL_PREFIXES * 2
_SUFFIXES = ["", "\n", '" and so on', " in the end", ";", " # for example"]

_PRODUCTION_PATHS = [
    "",
    "",
    "crawl/news",
    "src/app/db.py",
    "deploy/.env",
    "config/prod.yaml",
]
_EXAMPLE_PATHS = ["tests/test_login.py", "docs/setup.md", "examples/app.conf"]
_ALL_PATHS = _PRODUCTION_PATHS + _EXAMPLE_PATHS

# Each case is (is_secret label, value templates, prefixes, file paths).
_CASES = [
    (
        True,
        _RANDOM_VALUES,
        _CREDENTIAL_PREFIXES + _COMPOUND_NAME_PREFIXES + _SENTENCE_PREFIXES,
        _ALL_PATHS,
    ),
    (True, _PASSWORDS, _CREDENTIAL_PREFIXES + _SENTENCE_PREFIXES, _PRODUCTION_PATHS),
    (True, _TOKENS, _MIXED_PREFIXES, _ALL_PATHS),
    (True, _TOKENS, _NEUTRAL_PREFIXES + _SENTENCE_PREFIXES, _ALL_PATHS),
    (False, _RANDOM_VALUES, _DIGEST_PREFIXES + _NEUTRAL_PREFIXES, _ALL_PATHS),
    (False, _PASSWORDS[1:], _CREDENTIAL_PREFIXES, _EXAMPLE_PATHS),
    (False, _DUMMY_TOKENS, _MIXED_PREFIXES, _ALL_PATHS),
    (False, _PLACEHOLDERS, _CREDENTIAL_PREFIXES, _ALL_PATHS),
    (
        False,
        _BENIGN_VALUES + _PLACEHOLDERS[:3],
        _COMPOUND_NAME_PREFIXES + _SENTENCE_PREFIXES,
        _ALL_PATHS,
    ),
    (False, _BENIGN_VALUES + _PASSWORDS, _NEUTRAL_PREFIXES, _ALL_PATHS),
]


def generate_starter_findings(
    spark: SparkSession, rows_per_case: int = 600
) -> DataFrame:
    """Generate deterministic rows of `value`, `before`, `after`, `path` and `is_secret`."""
    cases_sql = ", ".join(
        f"struct({is_secret} AS is_secret, array({', '.join(map(_to_sql_struct, templates))}) AS shapes, "
        f"{_to_sql_array(prefixes)} AS leads, {_to_sql_array(paths)} AS paths)"
        for is_secret, templates, prefixes, paths in _CASES
    )
    df = spark.range(0, rows_per_case * len(_CASES), numPartitions=1)
    df = df.selectExpr("id", f"array({cases_sql})[int(id % {len(_CASES)})] AS kind")
    df = df.selectExpr("*", f"{_random_choice_sql('kind.shapes', -1)} AS shape")
    part_count_sql = "shape.least + pmod(hash(id, -2), shape.most - shape.least + 1)"
    parts_sql = f"transform(sequence(1, {part_count_sql}), i -> {_random_choice_sql('shape.parts', 'i')})"
    return df.selectExpr(
        f"format_string(shape.frame, array_join({parts_sql}, '')) AS value",
        f"{_random_choice_sql('kind.leads', -3)} AS before",
        f"{_random_choice_sql(_to_sql_array(_SUFFIXES), -4)} AS after",
        f"{_random_choice_sql('kind.paths', -5)} AS path",
        "kind.is_secret",
    )


def _random_choice_sql(array_sql: str, salt: int | str) -> str:
    return f"{array_sql}[pmod(hash(id, {salt}), size({array_sql}))]"


def _to_sql_struct(shape: _ValueTemplate) -> str:
    bounds_sql = f"{shape.least} AS least, {shape.most} AS most"
    return f"struct({_to_sql_array(shape.parts)} AS parts, {bounds_sql}, {_to_sql_string(shape.frame)} AS frame)"


def _to_sql_array(values: list[str] | str) -> str:
    return f"split({_to_sql_string('~'.join(values))}, '~')"


def _to_sql_string(text: str) -> str:
    return "'" + text.replace("'", r"\'").replace("{", r"\{") + "'"
