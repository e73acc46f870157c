"""Synthetic labelled findings for training a secret scanner until reviewed findings are available.

All values are fake: they are randomly generated in the published formats of credentials and common false positives.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tacitrec.core.frames import small_table
from tacitrec.llm.secrets import DICTIONARY_WORDS

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_SECRET_NAMES = (
    "password",
    "passwd",
    "DB_PASSWORD",
    "token",
    "auth_token",
    "secret",
    "client_secret",
    "api_key",
)
_BENIGN_NAMES = (
    "sha256",
    "md5",
    "commit",
    "checksum",
    "etag",
    "id",
    "request_id",
    "uuid",
    "digest",
    "public_key",
)
_NEUTRAL_NAMES = ("name", "title", "path", "mode", "result", "note", "see", "date")
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)
_CREDENTIAL_PREFIXES = (
    "Authorization: Bearer",
    "Authorization: Basic",
    "--password",
    "--token",
)
_PLAIN_PATHS = (
    None,
    "crawl",
    "src/client.py",
    "app/main.js",
    "notes.txt",
    "docs/setup.md",
    "tests/test_api.py",
)
_CONFIG_PATHS = (".env", "config/production.yaml", "settings.ini")
_CHECKSUM_PATHS = ("package-lock.json", "go.sum")


class _SyntheticFindingGenerator:
    """Generates candidate values and their contexts from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def characters(self, alphabet: str, min_length: int, most: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, most))
        )

    def word(self, min_length: int = 2, most: int = 9) -> str:
        apply_case = self.random.choice(
            (str.lower, str.lower, str.capitalize, str.upper)
        )
        return apply_case(self.characters(string.ascii_lowercase, min_length, most))

    def prose(self) -> str:
        return " ".join(self.word() for _ in range(self.random.randint(0, 5)))

    def service_credential(self) -> str:
        formats = (
            ("AKIA", string.ascii_uppercase + "234567", 16, 16),
            ("ASIA", string.ascii_uppercase, 16, 16),
            ("ghp_", _BASE62, 36, 36),
            ("glpat-", _BASE62, 20, 20),
            ("hf_", string.ascii_letters, 34, 34),
            ("npm_", _BASE62, 36, 36),
            ("xoxb-" + self.characters(string.digits, 11, 13) + "-", _BASE62, 24, 32),
            ("sk_live_", _BASE62, 24, 32),
            ("sk-", _BASE62, 32, 48),
            ("AIza", _BASE62 + "-_", 35, 35),
            (
                f"eyJ{self.characters(_BASE62, 20, 40)}.eyJ{self.characters(_BASE62, 30, 120)}.",
                _BASE62,
                43,
                43,
            ),
            ("-----BEGIN PRIVATE KEY-----\n", _BASE64, 64, 1600),
        )
        prefix, *body_spec = self.random.choice(formats)
        return prefix + self.characters(*body_spec)

    def random_value(self) -> str:
        return self.characters(
            self.random.choice((_HEX, _HEX, _HEX.upper(), _BASE62, _BASE64)), 16, 64
        )

    def password(self) -> str:
        word_based = (
            self.word(4, 8)
            + self.characters(string.digits, 1, 4)
            + self.characters("!#$%*", 0, 1)
        )
        generated = self.characters(_BASE62 + "!#$%&*@:;,", 8, 20)
        return self.random.choice(
            (word_based, generated, self.characters(_HEX, 10, 20))
        )

    def uuid(self) -> str:
        return "-".join(
            self.characters(_HEX, length, length) for length in (8, 4, 4, 4, 12)
        )

    def identifier(self) -> str:
        words = self.random.sample(DICTIONARY_WORDS, self.random.randint(2, 5))
        camel_case = words[0] + "".join(map(str.capitalize, words[1:]))
        base_name = self.random.choice(
            (
                camel_case,
                self.random.choice("_-/.").join(words),
                "_".join(words).upper(),
            )
        )
        return base_name + self.characters(string.digits, 0, 2)

    def placeholder(self) -> str:
        filler = self.characters(self.random.choice("xX*0"), 6, 32)
        return self.random.choice(
            (
                filler,
                "changeme",
                "required",
                "your-api-key-here",
                f"${{{self.identifier()}}}",
            )
        )

    def number(self) -> str:
        groups = [self.characters(string.digits, 2, 4) for _ in range(4)]
        return self.random.choice(
            (
                self.characters(string.digits, 6, 24),
                self.random.choice("-./").join(groups),
            )
        )

    def date(self) -> str:
        year, month, day = (
            self.random.randint(*bounds) for bounds in ((1990, 2039), (1, 12), (1, 28))
        )
        return self.random.choice("-./").join((str(year), f"{month:02}", f"{day:02}"))

    def among_words(self) -> tuple[str, str]:
        return f"{self.prose()} ", f" {self.prose()}"

    def in_url(self) -> tuple[str, str]:
        return (
            f"{self.prose()} {self.word()}://{self.word(0)}:",
            f"@{self.word()}.example {self.prose()}",
        )

    def announced(self) -> tuple[str, str]:
        return (
            f"{self.prose()} {self.random.choice(_CREDENTIAL_PREFIXES)} ",
            f" {self.prose()}",
        )

    def assigned_to(self, names: tuple[str, ...]) -> Callable[[], tuple[str, str]]:
        def generate_context() -> tuple[str, str]:
            opening, closing = self.random.choice(_ASSIGNMENTS)
            return (
                f"{self.prose()} {self.random.choice(names)}{opening}",
                f"{closing} {self.prose()}",
            )

        return generate_context

    def findings(self, samples_per_scenario: int) -> Iterator[dict]:
        secret, benign, neutral = map(
            self.assigned_to, (_SECRET_NAMES, _BENIGN_NAMES, _NEUTRAL_NAMES)
        )
        scenarios = [
            (
                True,
                self.service_credential,
                (self.among_words, self.among_words, secret, benign, neutral),
            ),
            (True, self.random_value, (secret, secret, self.announced)),
            (True, self.password, (secret, secret, self.in_url)),
            (False, self.random_value, (self.among_words, benign)),
            (False, self.password, (neutral,)),
            (False, self.uuid, (self.among_words, benign)),
            (False, self.identifier, (self.among_words, secret, neutral)),
            (False, self.placeholder, (secret, neutral, self.in_url)),
            (False, self.number, (self.among_words, neutral)),
            (False, self.date, (secret,)),
            (False, lambda: self.word(6, 30), (self.among_words, neutral)),
        ]
        for is_secret, generate_value, context_generators in scenarios:
            paths = (
                _PLAIN_PATHS
                + _CONFIG_PATHS
                + (_CONFIG_PATHS if is_secret else _CHECKSUM_PATHS)
            )
            for generate_context in context_generators * samples_per_scenario:
                before, after = generate_context()
                path = self.random.choice(paths)
                yield {
                    "candidate": generate_value(),
                    "before": before,
                    "after": after,
                    "path": path,
                    "is_secret": is_secret,
                }


def generate_synthetic_findings(
    spark: SparkSession, samples_per_scenario: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``samples_per_scenario`` labelled findings for each listed pairing of value type and context.

    To include reviewed findings, union them with the result.
    """
    return small_table(
        spark,
        _SyntheticFindingGenerator(seed).findings(samples_per_scenario),
        FINDINGS_SCHEMA,
    ).coalesce(1)
