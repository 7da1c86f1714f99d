"""Regex patterns for candidate secrets, and their features as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASSIGNMENT = r"""(?:[=:]|=>)[ \t]{0,16}["']?"""
# Whitespace between the lines of a key, including escaped newlines inside a JSON string.
_LINE_BREAK = r"(?:\s|\\[nr])++"

CANDIDATE_PATTERN = "|".join(
    (
        # A private key block with optional headers, up to its END line or the point of truncation.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        rf"(?:{_LINE_BREAK}[A-Z][\w-]{{1,30}}: [^\n\\]{{0,200}}+)*+"
        r"(?:[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{1,32}-----"
        rf"|(?:{_LINE_BREAK}[A-Za-z0-9+/=]{{20,}}+)++)",
        # The password in a URL.
        r"(?<=:)(?<=://[\w.-]{0,40}:)[^\s@/]{6,128}+(?=@)",
        # An assigned value. The first two assertions avoid the costly lookbehind at most positions.
        rf"(?<!\w)(?=\S{{8}})(?<={_ASSIGNMENT})"
        r"""(?!//)[\w+/!@#$%^&*.~-]{8,}+(?:={1,2}+(?![\w"']))?(?!\p{L})""",
        # A JWT, or any other long unbroken string.
        r"""(?<![\p{L}\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{16,}+(?:={1,2}+(?![\w"']))?)"""
        r"(?!\p{L})",
    )
)
# Text that is safe to skip: no candidate starts inside a word, or in the short whitespace-ended
# runs after it if nothing there could open an assignment (= or :), a JWT (eyJ) or a key block (-).
_PROSE = r"\w++(?:[^=:J-]{0,15}\s)*+"
# Two capture groups: the text before the next candidate, and the candidate (empty at end of input).
GAP_AND_CANDIDATE_PATTERN = (
    rf"((?:(?!{CANDIDATE_PATTERN})(?:{_PROSE}|(?s:.)))*+)({CANDIDATE_PATTERN}|\z)"
)
CONTEXT_CHARS = 48

# Key prefixes used by well-known services.
ISSUER_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk- sk_live_ rk_live_ npm_ hf_ "
    "pypi- eyJ -----BEGIN"
).split()

# Keywords that typically precede a credential, and keywords that precede a harmless value.
SECRET_WORDS = (
    "password passwd passphrase pwd secret token key auth bearer credential".split()
)
HARMLESS_WORDS = (
    "sha md5 hash digest checksum commit revision etag uuid example public".split()
)

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
access account admin api app application auth base build cache change class client code com config
connection content controller create data database default demo dummy enabled env environ error
example factory false file format get handler here home http index insert internal key lib list
local main manager me message module name none null object org password path placeholder private
project provider public redacted replace request required response sample secret server service
session set settings source src string system template test the token true type update user util
value version www xxxx your
""".split()

_CHARACTER_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector as an array of doubles. All arguments must be non-null."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def preceded_by(keywords: list[str]) -> Column:
        return before.rlike(
            rf"(?i)({'|'.join(keywords)})\w{{0,12}}( is)?(\W[ \t]*+){{1,6}}\z"
        )

    feature_exprs = {
        "length": length,
        "transitions": (F.regexp_count(value, F.lit(_CHARACTER_RUN)) - 1) / length,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "dictionary": match_ratio(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "issuer prefix": value.rlike(f"^({'|'.join(ISSUER_PREFIXES)})"),
        "sample path": path.rlike(
            r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|docs?)\b"
        ),
        "settings path": path.rlike(
            r"(?i)\.(env|ini|cfg|conf|ya?ml|toml|properties)\b|config"
        ),
        "secret word": preceded_by(SECRET_WORDS)
        | before.rlike(r"://[\w.-]*:\z") & after.startswith("@"),
        "harmless word": preceded_by(HARMLESS_WORDS),
        "assigned": before.rlike(rf"{_ASSIGNMENT}\z"),
        "called": after.rlike(r"^[(\[]"),
    }
    return F.array(*(feature.cast("double") for feature in feature_exprs.values()))
