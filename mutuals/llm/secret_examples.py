"""Synthetic labelled findings for bootstrapping a secret scanner before reviewed data exists.

A seeded generator mimics the formats of real credentials and common false positives. None of the
generated values is a real credential.
"""

import base64
import string
from random import Random
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mutuals.llm.secret_features import DICTIONARY

_ALPHANUMERIC = string.ascii_letters + string.digits

# The published prefixes, alphabets and lengths of common key formats.
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("eyJ", _ALPHANUMERIC + "-_.", 120),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
)
_SECRET_NAMES = (
    "access_key access_token api_key apiKey apikey auth auth_token client_secret credentials "
    "db_password passwd password private_key pwd secret secret_key token"
).split()
_PASSWORD_NAMES = "db_pass db_password passphrase passwd password pwd secret".split()
_KEYWORDS = "0 1 bool false False int nil no none None null off on str string true True yes".split()
_NON_SECRET_NAMES = (
    "build checksum commit digest etag fingerprint guid hash id integrity md5 request_id revision "
    "sha1 sha256 token_hash trace uuid version"
).split()
_ASSIGNMENTS = (
    ('{} = "', '"'),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{}='", "'"),
)
_SETTINGS_PATHS = (".env", "config/credentials.yml", "deploy/secrets.json")
_ASSET_PATHS = ("package-lock.json", "static/bundle.min.js", "assets/logo.svg")
_OTHER_PATHS = ("", "", "README.md", "docs/guide.html", "src/app/main.py", "notes.txt")
_WORDS = sorted(DICTIONARY)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``candidate``, ``before``, ``after``, ``path``, ``is_secret``."""
    generator = _ExampleGenerator(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding() for _ in range(count)])
    )


class _ExampleGenerator(Random):
    def finding(self) -> dict:
        all_paths = _SETTINGS_PATHS + _ASSET_PATHS + _OTHER_PATHS * 2
        key_contexts = [self.secret_name] * 3 + [self.login]
        assignment_contexts = [self.secret_name, self.password_name]
        is_secret, value_generators, context_generators, paths = self.choice(
            (
                (True, [self.digest], [self.secret_name], all_paths),
                (
                    True,
                    [self.noise, self.password, self.uuid],
                    [self.secret_name],
                    all_paths,
                ),
                (
                    True,
                    [self.noise, self.password, self.digest],
                    [self.login],
                    all_paths,
                ),
                (
                    True,
                    [self.formatted_key],
                    [self.prose, self.secret_name, self.name],
                    all_paths,
                ),
                (True, [self.noise], [self.name], _SETTINGS_PATHS),
                (
                    True,
                    [self.chosen_password, self.pass_phrase],
                    [self.password_name],
                    all_paths,
                ),
                (False, [self.keyword, self.hint], assignment_contexts, all_paths),
                (False, [self.noise], [self.name, self.prose], _ASSET_PATHS),
                (
                    False,
                    [self.digest, self.uuid, self.noise],
                    [self.harmless_name],
                    all_paths,
                ),
                (False, [self.digest, self.uuid, self.number], [self.prose], all_paths),
                (False, [self.placeholder, self.identifier], key_contexts, all_paths),
                (
                    False,
                    [self.identifier, self.number, self.long_word],
                    [self.name],
                    all_paths,
                ),
                (False, [self.long_word, self.identifier], [self.prose], all_paths),
            )
        )
        before, after = self.choice(context_generators)()
        return {
            "candidate": self.choice(value_generators)(),
            "before": self.sentence() + " " + before,
            "after": after + " " + self.sentence(),
            "path": self.choice(paths),
            "is_secret": is_secret,
        }

    def drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def syllables(self, min_count: int, max_count: int) -> str:
        parts = (
            self.drawn("bcdfghklmnprstvwz", self.randint(1, 2)) + self.choice("aeiou")
            for _ in range(self.randint(min_count, max_count))
        )
        return "".join(parts)

    def sentence(self) -> str:
        return " ".join(self.syllables(2, 3) for _ in range(self.randint(0, 3)))

    def digest(self) -> str:
        hex_digest = self.randbytes(self.choice((12, 16, 20, 24, 32))).hex()
        return self.choice((hex_digest, hex_digest, hex_digest.upper()))

    def uuid(self) -> str:
        return str(UUID(bytes=self.randbytes(16), version=4))

    def noise(self) -> str:
        encoded = base64.b64encode(self.randbytes(self.randint(15, 64))).decode()
        return self.choice((encoded, self.drawn(_ALPHANUMERIC, self.randint(16, 64))))

    def password(self) -> str:
        return self.drawn(_ALPHANUMERIC + "!#$%*?", self.randint(8, 24))

    def chosen_password(self) -> str:
        word = self.choice((str.lower, str.title))(self.syllables(1, 3))
        word_with_digits = (
            word
            + self.drawn(string.digits, self.randint(1, 4))
            + self.choice(("", "", "!"))
        )
        random_chars = self.drawn(_ALPHANUMERIC + "!#$%*?&,;@", self.randint(4, 20))
        return self.choice((word_with_digits, random_chars))

    def pass_phrase(self) -> str:
        words = [self.syllables(1, 3) for _ in range(self.randint(2, 6))]
        return self.choice((str.lower, str.lower, str.capitalize))(" ".join(words))

    def keyword(self) -> str:
        return self.choice(self.choice((_KEYWORDS, _WORDS))) + self.choice(
            ("", "", "", ",", ")")
        )

    def hint(self) -> str:
        words = self.choices(_WORDS, k=self.randint(2, 5))
        return self.choice((str.lower, str.capitalize))(" ".join(words))

    def formatted_key(self) -> str:
        if self.random() < 0.1:
            pem_label = self.choice(("", "EC ", "OPENSSH ", "RSA ")) + "PRIVATE KEY"
            body = base64.encodebytes(self.randbytes(self.randint(40, 1200))).decode()
            return f"-----BEGIN {pem_label}-----\n{body}-----END {pem_label}-----"
        prefix, alphabet, length = self.choice(_KEY_FORMATS)
        return prefix + self.drawn(alphabet, length)

    def number(self) -> str:
        groups = (self.drawn(string.digits, 4) for _ in range(self.randint(2, 6)))
        return self.choice(("", "", "-", ".")).join(groups)

    def long_word(self) -> str:
        return self.choice((str.lower, str.lower, str.title, str.upper))(
            self.syllables(4, 14)
        )

    def identifier(self) -> str:
        convert_case = self.choice((str.lower, str.title, str.upper))
        words = map(convert_case, self.choices(_WORDS, k=self.randint(2, 5)))
        return self.choice(("", "_", "-", "/", ".")).join(words) + self.choice(
            ("", "", "2", "_v1")
        )

    def placeholder(self) -> str:
        length = self.randint(8, 40)
        dummy_values = self.choice("xX0*-") * length, (string.digits * 4)[:length]
        return self.choice(
            (*dummy_values, f"${{{self.identifier()}}}", f"<{self.identifier()}>")
        )

    def prose(self) -> tuple[str, str]:
        return self.choice(
            (("", ""), ("", ""), ("", "."), ("", "@example.com"), ('"', '"'))
        )

    def login(self) -> tuple[str, str]:
        url_context = f"https://{self.syllables(2, 3)}:", "@example.com/"
        return self.choice((url_context, ("Authorization: Bearer ", "")))

    def assigned(self, name: str) -> tuple[str, str]:
        before, after = self.choice(_ASSIGNMENTS)
        return before.format(self.choice((name, name, name.upper()))), after

    def name(self) -> tuple[str, str]:
        return self.assigned(self.syllables(2, 4))

    def secret_name(self) -> tuple[str, str]:
        return self.assigned(self.choice(_SECRET_NAMES))

    def password_name(self) -> tuple[str, str]:
        return self.assigned(self.choice(_PASSWORD_NAMES))

    def harmless_name(self) -> tuple[str, str]:
        name = self.choice(_NON_SECRET_NAMES)
        return self.choice((self.assigned(name), self.assigned(name), (f"{name} ", "")))
