"""SQL expressions that extract candidate secrets from text and compute their features.

A finding is a `value` with the text `before` and `after` it and the `path` of its document.
"""

# Number of characters on each side of a value to search for context keywords.
CONTEXT_CHARS = 48

# Documented formats of common access tokens.
_TOKEN_PATTERNS = [
    r"A[KS]IA[0-9A-Z]{16}\b",
    r"gh[pousr]_\w{30,}+",
    r"github_pat_\w{40,}+",
    r"glpat-[\w-]{20,}+",
    r"xox[abprs]-[\w-]{15,}+",
    r"AIza[\w-]{35}",
    r"[rs]k_live_\w{16,}+",
    r"sk-(?=[A-Za-z_-]*+\d)[\w-]{32,}+",
    r"npm_[A-Za-z0-9]{36}\b",
    r"hf_[A-Za-z0-9]{34}\b",
    r"SG\.[\w-]{22}\.[\w-]{43}",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
]
_KNOWN_TOKEN = "|".join(_TOKEN_PATTERNS)

# Match a private key of any length through its END line, unless another block begins first.
_COMPLETE_PEM_BODY = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,50}-----"

# For a truncated key, match the header and base64 lines, which may be quoted, escaped or commented.
_PEM_SEPARATOR = r"(?:[\s\x22\x27,>#*]|\\++[rn]?|(?:\+|//)(?=[\s\x22\x27]))*+"
_HEADER_LINE = r"[A-Za-z][A-Za-z-]*+: (?:[^\r\n\\-]|-(?!----))*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_SHORT_LAST_LINE = (
    rf"(?:\r?\n|(?:\\++[rn])++)[ \t>#]*+{_BASE64}++(?=[\r\n\\\x22\x27]|\.\.\.|\z)"
)
_TRUNCATED_PEM_BODY = (
    rf"[A-Z ]*+-----(?:{_PEM_SEPARATOR}{_HEADER_LINE})*+"
    rf"(?:{_PEM_SEPARATOR}{_BASE64}{{16,}}+)++(?:{_SHORT_LAST_LINE})?"
)
_PRIVATE_KEY = rf"-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY(?:{_COMPLETE_PEM_BODY}|{_TRUNCATED_PEM_BODY})"

_LONG_TOKEN_WITH_DIGIT = r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+"
_PADDING = r"(?:==?+(?![\w\x22\x27]))?"
_STANDALONE_TOKEN = rf"(?<![\w+/-])(?=[\w+/.-]{{20}})(?:{_KNOWN_TOKEN}|{_LONG_TOKEN_WITH_DIGIT}{_PADDING})"

# Each long lookbehind is guarded by a short one that cheaply rejects almost all positions.
_AFTER_ASSIGNMENT = r"(?<=(?:[=:]|=>)[ \t]?[\x22\x27]?)"
_AFTER_ALIGNMENT = r"(?<=[ \t]{2}[\x22\x27]?)(?<=[=:>][ \t]{2,24}[\x22\x27]?)"
_AFTER_PASSWORD_PHRASE = r"(?<=is )(?<=(?i:password|passphrase) is )"
_AFTER_OPTION = r"(?<=(?:rd|en|et|ey) )(?<=--(?:password|token|secret|api-key) )"
_VALUE_PREFIX = "|".join(
    [_AFTER_ASSIGNMENT, _AFTER_ALIGNMENT, _AFTER_PASSWORD_PHRASE, _AFTER_OPTION]
)
_BARE_VALUE = rf"(?!//|>)[^\s\x22\x27,;=:]{{6,}}+{_PADDING}"
_ASSIGNED_VALUE = rf"(?<=[=:> \t\x22\x27])(?=\S{{6}})(?:{_VALUE_PREFIX}){_BARE_VALUE}"
_URL_PASSWORD = r"(?<=:)(?<=://[\w.%+-]{1,40}:)[^\s/\x22\x27]{6,128}(?=@)"
_XML_ELEMENT_VALUE = r"(?<=>)(?<=(?i:password|secret|token|key)>)[^\s<>]{6,}+(?=</)"
CANDIDATE_PATTERN = f"r'{_PRIVATE_KEY}|{_URL_PASSWORD}|{_XML_ELEMENT_VALUE}|{_STANDALONE_TOKEN}|{_ASSIGNED_VALUE}'"

# Words common in placeholders, identifiers and settings, but not in random strings.
DICTIONARY = """
about access account admin api app application args auth base bearer build cache change client code
config connection content count credential current data database default demo description dev
disabled dummy empty enabled enter env environ error example fake false field file form from get
handler header here hidden host http index info input insert item key length list load local login
main manager message method missing model module name new none not null number object old optional
options output page param pass password path placeholder private production project provider public
put read redacted removed replace request required reset response result sample secret secure self
server service session set settings some source store string system temp test text the this todo
token true type undefined unknown update user value variable version with word your
""".split()

_KEY = r"(?<![a-z])key|(?-i:Key)|(?:api|access|secret|private)key"
_NON_SECRET_KEY = r"(?:public|primary|foreign|partition|sort|cache)[ _-]?key"
_CREDENTIAL_WORDS = (
    rf"pass(?:word|wd|phrase)?|pwd|secret|token|credentials?|auth|bearer|basic|{_KEY}"
)
_DIGEST_WORDS = rf"sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|id|{_NON_SECRET_KEY}"
_EXAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|e\.g\."
_EXAMPLE_FOLDERS = r"tests?|specs?|fixtures?|mocks?|examples?|samples?|docs?|readme"
_SETTINGS_FILES = (
    r"env|ini|cfg|conf|config|properties|ya?ml|toml|tfvars|pem|settings|credentials"
)

_VALUE = "finding.value"
_LENGTH = "greatest(length(finding.value), 1)"
_BEFORE = r"regexp_replace(finding.before, r'[ \t]+', ' ')"
_DICTIONARY = "|".join(sorted(DICTIONARY, key=len, reverse=True))


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count({_VALUE}, r'{pattern}') / {_LENGTH}"


def _match_flag_sql(text: str, pattern: str) -> str:
    return f"int(regexp_like({text}, r'{pattern}'))"


# SQL expression for each feature, evaluated on a struct named `finding`.
FEATURES = {
    "length": f"length({_VALUE})",
    "digits": _match_ratio_sql(r"\d"),
    "capitals": _match_ratio_sql("[A-Z]"),
    "symbols": _match_ratio_sql("[^A-Za-z0-9]"),
    "class_transitions": _match_ratio_sql("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
    "digit_transitions": _match_ratio_sql(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
    "repeat_transitions": _match_ratio_sql(r"(.)(?=\1)"),
    "dictionary_coverage": (
        f"1 - length(regexp_replace(lower({_VALUE}), '{_DICTIONARY}', '')) / {_LENGTH}"
    ),
    "known_shape": _match_flag_sql(_VALUE, f"^(?:{_PRIVATE_KEY}|{_KNOWN_TOKEN})"),
    "holds_example_word": _match_flag_sql(_VALUE, f"(?i){_EXAMPLE_WORDS}"),
    "is_code": _match_flag_sql(_VALUE, r"^[$%]?[{<(]|^\$[A-Z_]++$|^[A-Za-z_.]++[(\[]"),
    "after_credential_word": _match_flag_sql(
        _BEFORE,
        rf"(?i)(?:{_CREDENTIAL_WORDS})(?:_[a-z]+| is)?\W{{0,6}}$|://[\w.%+-]+:$",
    ),
    "after_longer_name": _match_flag_sql(
        _BEFORE, rf"(?i)(?:{_CREDENTIAL_WORDS})_(?!key\W)[a-z]+\W+$"
    ),
    "in_sentence": _match_flag_sql(_BEFORE, r"(?i)[a-z] [a-z]+(?::| is) $"),
    "after_digest_word": _match_flag_sql(
        _BEFORE, rf"(?i)(?<![a-z])(?:{_DIGEST_WORDS})\W{{0,6}}$"
    ),
    "near_example_word": _match_flag_sql(
        "concat_ws(' ', finding.before, finding.after)",
        rf"(?i)(?<![.@])(?:{_EXAMPLE_WORDS})",
    ),
    "in_example_path": _match_flag_sql(
        "finding.path", rf"(?i)(?<![a-z])(?:{_EXAMPLE_FOLDERS})(?![a-z])"
    ),
    "in_settings_path": _match_flag_sql(
        "finding.path", rf"(?i)(?<![a-z])(?:{_SETTINGS_FILES})(?![a-z])"
    ),
}


def build_features_sql(finding: str) -> str:
    """Build SQL for a finding's feature array, replacing nulls with 0."""
    values = ", ".join(f"nvl(double({feature}), 0D)" for feature in FEATURES.values())
    return sql_let("finding", finding, f"array({values})")


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
