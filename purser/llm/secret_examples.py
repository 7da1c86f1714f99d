"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed data is available.

All values come from a seeded random generator; none is, or ever was, a real credential.
"""

from __future__ import annotations

import json
import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.secret_features import (
    DICTIONARY,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    SECRET_WORDS,
)

FINDING_FIELDS = (
    "value: string, before: string, after: string, path: string, is_secret: boolean"
)

_HEX = string.hexdigits[:16]
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_ASSIGNMENTS = [("=", ""), (' = "', '"'), (": ", ""), ('": "', '",'), ("='", "'")]
_PATHS = ["", "crawl", "src/main.py", "notes.txt", "deploy/.env", "config/app.yaml"]
_SAMPLE_PATHS = ["docs/setup.md", "tests/test_login.py", "examples/config.ini"]


def generate_synthetic_findings(
    spark: SparkSession, rounds: int = 120, seed: int = 7
) -> DataFrame:
    """Generate `rounds` findings for each common type of credential and false positive."""
    generator = _FindingGenerator(seed)
    field_names = [field.split(":")[0] for field in FINDING_FIELDS.split(", ")]
    rows = [
        dict(zip(field_names, (*finding, is_secret)))
        for _ in range(rounds)
        for is_secret, findings in (
            (True, generator.secrets()),
            (False, generator.false_alarms()),
        )
        for finding in findings
    ]
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{FINDING_FIELDS}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


class _FindingGenerator(random.Random):
    """Generates findings as (value, text before, text after, path) tuples."""

    def secrets(self) -> Iterator[tuple[str, ...]]:
        prefixed_token = self.choice(ISSUER_PREFIXES) + self.chars(
            _ALPHANUMERIC + "_-", 20, 140
        )
        aws_key_id = self.choice(["AKIA", "ASIA"]) + self.chars(
            _ALPHANUMERIC[26:], 16, 16
        )
        base32_key_id = "AKIA" + self.chars(string.ascii_uppercase + "234567", 16, 16)
        for value in prefixed_token, aws_key_id, base32_key_id:
            yield self.in_prose(value)
            yield self.assigned(value, SECRET_WORDS + ["id", "value"])
        password = self.word(4, 9).title() + self.chars(string.digits + "!#$", 4, 6)
        for value in (
            self.hexadecimal(16, 24),
            self.hexadecimal(24, 64),
            self.hexadecimal(16, 40) + self.chars("!#$%&*.", 0, 3),
            self.chars(_BASE64, 20, 88) + self.chars("=", 0, 2),
            self.chars(_ALPHANUMERIC + "!@#$%", 10, 24),
            self.identifier_number(),
        ):
            yield self.assigned(value, SECRET_WORDS)
        yield *self.assigned(password, SECRET_WORDS)[:3], self.choice(_PATHS)
        yield self.in_prose(
            self.chars(_ALPHANUMERIC, 20, 64), self.choice(SECRET_WORDS)
        )
        yield self.chars(
            _ALPHANUMERIC, 8, 24
        ), f"db://{self.word(3, 8)}:", "@host/db", self.path()

    def false_alarms(self) -> Iterator[tuple[str, ...]]:
        words = self.sample(DICTIONARY, self.randint(3, 6))
        name = self.choice(["_", "-", "/", "."]).join(words)
        camel_case = words[0] + "".join(word.title() for word in words[1:])
        long_word = self.word(16, 36)
        for value in (
            self.choice([name, name.upper(), camel_case]),
            self.choice([long_word, long_word.title()]),
            long_word.upper(),
            self.chars(string.digits, 16, 24),
            self.chars(string.digits, 16, 19) + self.word(1, 8),
            self.hexadecimal(32, 64),
            self.identifier_number(),
        ):
            yield self.in_prose(value)
            yield self.assigned(value, HARMLESS_WORDS + ["id", "name", "url"])
        yield self.assigned(self.chars(_BASE64, 24, 88), HARMLESS_WORDS)
        yield self.in_prose(self.hexadecimal(16, 64), self.choice(HARMLESS_WORDS))
        yield self.assigned(self.word(8, 15), ["note", "title", *SECRET_WORDS])
        for placeholder in self.choice([name, name.upper()]), self.choice("xX*0") * len(
            name
        ):
            yield self.assigned(placeholder, SECRET_WORDS)
        dummy_password = self.choice(
            ["password", "secret", "test", "dummy"]
        ) + self.chars("1234", 3, 4)
        yield *self.assigned(dummy_password, SECRET_WORDS)[:3], self.choice(
            _SAMPLE_PATHS
        )
        yield camel_case, f"{self.choice(SECRET_WORDS)} = ", "(request)", self.path()

    def assigned(self, value: str, names: list[str]) -> tuple[str, ...]:
        prefix, suffix = self.choice(_ASSIGNMENTS)
        name = self.choice(["", "api_", "db_"]) + self.choice(names)
        name = self.choice([name, name.upper()])
        return value, f"{self.word(2, 9)} {name}{prefix}", suffix + "\n", self.path()

    def in_prose(self, value: str, keyword: str | None = None) -> tuple[str, ...]:
        return (
            value,
            f"{keyword or self.word(2, 9)} ",
            f" {self.word(2, 9)}",
            self.path(),
        )

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self, min_length: int, max_length: int) -> str:
        return self.chars(string.ascii_lowercase + "aeioeetnrs", min_length, max_length)

    def hexadecimal(self, min_length: int, max_length: int) -> str:
        return self.chars(
            self.choice([_HEX, _HEX, _HEX.upper()]), min_length, max_length
        )

    def identifier_number(self) -> str:
        return "-".join(self.chars(_HEX, size, size) for size in (8, 4, 4, 4, 12))

    def path(self) -> str:
        return self.choice(_PATHS + _SAMPLE_PATHS)
