"""Synthetic labelled findings for bootstrapping the scanner when no labelled data is available.

Every value is generated from hashes of row numbers; none is a real credential.
"""

import string
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    left,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    repeat,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from placetally.llm.casing import capitalised, upper_ascii
from placetally.llm.secret_candidates import find_candidates
from placetally.sources.folders import materialize

SYNTHETIC_ROWS_PER_KIND = 300
BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

# Key names used for secrets, and for benign values that resemble secrets.
SECRET_NAMES = [
    "password",
    "passwd",
    "pwd",
    "db_password",
    "secret",
    "client_secret",
    "secretKey",
    "token",
    "auth_token",
    "accessToken",
    "api_key",
    "apikey",
    "access_key",
    "credentials",
    "bearer",
]
BENIGN_NAMES = [
    "commit",
    "sha",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "revision",
    "id",
    "request_id",
    "uuid",
    "order",
    "version",
    "integrity",
    "file",
    "name",
    "class",
    "note",
    "page",
]
# Words common in placeholders and identifiers. They are included in every dictionary.
CODE_WORDS = [
    "your",
    "example",
    "sample",
    "dummy",
    "placeholder",
    "change",
    "changeme",
    "replace",
    "insert",
    "here",
    "test",
    "default",
    "redacted",
    "value",
    "string",
    "config",
    "settings",
    "user",
    "request",
    "handler",
    "service",
    "manager",
    "factory",
    "token",
    "secret",
    "password",
    "api",
    "key",
    "get",
    "none",
    "null",
    "required",
]
PROSE_WORDS = [
    "the",
    "of",
    "and",
    "is",
    "see",
    "with",
    "from",
    "in",
    "was",
    "for",
    "this",
    "to",
]
# Typical file paths for real secrets and for false positives.
PRODUCTION_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/credentials.json",
    "src/settings.py",
]
BENIGN_PATHS = [
    "package-lock.json",
    "tests/fixtures/data.json",
    "docs/example.md",
    "CHANGELOG",
]
ASSIGNMENTS = ["=", " = ", ": ", '="', ' = "', " = '", '": "']


def generate_synthetic_findings(
    spark: SparkSession, rows_per_kind: int = SYNTHETIC_ROWS_PER_KIND, seed: int = 0
) -> DataFrame:
    """Generate common secrets and false positives in typical contexts, labelled ``is_secret``."""
    rng = _SeededSampler(seed)
    hexadecimal = rng.cased(
        rng.letters("0123456789abcdef", rng.pick([16, 20, 24, 32, 40, 64]))
    )
    token = rng.letters(None, rng.pick([16, 20, 24, 32, 40, 44, 64]))
    password = concat(
        rng.letters(None, rng.roll(9) + 6), rng.pick(["", "", "!", "#7", "$"])
    )
    service_key = rng.pick(
        [
            concat(
                lit("AKIA"), rng.letters("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", lit(16))
            ),
            concat(
                rng.pick(["ghp_", "AIza", "xoxb-", "sk_live_", "glpat-", "eyJ"]), token
            ),
            concat(lit("-----BEGIN PRIVATE KEY-----\n"), repeat(token, 8)),
        ]
    )
    number = rng.letters("0123456789", rng.roll(18) + 6)
    uuid = concat_ws(
        "-", *(rng.letters("0123456789abcdef", lit(n)) for n in (8, 4, 4, 4, 12))
    )
    parts = F.slice(
        array(*(rng.pick(CODE_WORDS) for _ in range(4))), 1, rng.roll(4) + 1
    )
    identifier = concat(
        rng.pick(
            [
                rng.cased(array_join(parts, "_")),
                array_join(parts, "-"),
                array_join(transform(parts, capitalised), ""),
                concat(lit("${"), upper_ascii(array_join(parts, "_")), lit("}")),
                concat(rng.word(), capitalised(rng.word()), capitalised(rng.word())),
            ]
        ),
        rng.pick(["", "", "", "2", "_v1", "123"]),
    )
    masked_value = repeat(rng.pick(["x", "X", "*", "0"]), rng.roll(30) + 6)

    def assign_to(name: Column) -> Column:
        return concat(rng.cased(name), rng.pick(ASSIGNMENTS))

    secret_prefix = assign_to(rng.pick(SECRET_NAMES))
    benign_prefix = assign_to(rng.pick(BENIGN_NAMES))
    neutral_prefix = rng.pick([lit(""), lit(""), assign_to(rng.word())])
    any_prefix = rng.pick([secret_prefix, benign_prefix, neutral_prefix])
    login_prefix = concat(rng.word(), lit("://"), rng.word(), lit(":"))
    templates = [
        (True, secret_prefix, hexadecimal),
        (
            True,
            rng.pick([secret_prefix, secret_prefix, lit("Authorization: Bearer ")]),
            token,
        ),
        (True, secret_prefix, rng.pick([password, password, uuid])),
        (True, rng.pick([any_prefix, lit("")]), service_key),
        (True, login_prefix, concat(password, lit("@db"))),
        (False, benign_prefix, rng.pick([hexadecimal, token, uuid, password])),
        (False, neutral_prefix, rng.pick([hexadecimal, uuid])),
        (False, rng.pick([benign_prefix, neutral_prefix]), number),
        (False, secret_prefix, rng.pick([identifier, identifier, masked_value])),
        (False, any_prefix, identifier),
        (
            False,
            rng.pick([benign_prefix, assign_to(rng.word())]),
            rng.cased(rng.word()),
        ),
    ]
    examples = [
        struct(
            lit(label).alias("is_secret"), prefix.alias("lead"), value.alias("made_up")
        )
        for label, prefix, value in templates
    ]
    df = spark.range(rows_per_kind, numPartitions=1).select(
        "id", posexplode(array(*examples)).alias("kind", "example")
    )
    df = df.select((col("id") * len(templates) + col("kind")).alias("id"), "example.*")

    leading_text = concat(rng.prose(), rng.pick([" ", "\n"]), col("lead"))
    production_path = when(
        col("is_secret") == (rng.roll(5) > 0), rng.pick(PRODUCTION_PATHS)
    )
    snippets = df.select(
        col("id").alias("doc_id"),
        "is_secret",
        F.length(leading_text).alias("start"),
        concat(leading_text, "made_up", rng.pick([" ", '" ', "; "]), rng.prose()).alias(
            "text"
        ),
        when(rng.roll(2) > 0, production_path.otherwise(rng.pick(BENIGN_PATHS))).alias(
            "path"
        ),
    )
    snippets = materialize(snippets)
    labels = snippets.select("doc_id", "start", "is_secret")
    return find_candidates(snippets, "path").join(labels, ["doc_id", "start"])


class _SeededSampler:
    """Generates deterministic pseudo-random values per ``id``. Each call is an independent draw."""

    def __init__(self, seed: int) -> None:
        self._throws = count(seed << 16)

    def roll(self, upper_bound: int) -> Column:
        return pmod(self._hash(), lit(upper_bound)).cast("int")

    def pick(self, options: list) -> Column:
        return array(*map(lit, options))[self.roll(len(options))]

    def cased(self, text: Column) -> Column:
        return when(self.roll(4) == 0, upper_ascii(text)).otherwise(text)

    def letters(self, alphabet: str | None, length: Column) -> Column:
        """Generate up to 64 random characters from ``alphabet``, or from Base64 if it is None."""
        text = left(base64(unhex(sha2(self._hash().cast("string"), 384))), length)
        return translate(text, BASE64, (alphabet * 64)[:64]) if alphabet else text

    def word(self) -> Column:
        """Generate a pronounceable pseudo-word."""
        consonants = self.letters("bcdfghlmnprstv", self.roll(4) + 2)
        return regexp_replace(
            consonants, ".", self.pick(["$0a", "$0e", "$0i", "$0on", "$0ur"])
        )

    def prose(self) -> Column:
        words = [self.pick([self.word(), self.pick(PROSE_WORDS)]) for _ in range(3)]
        return concat_ws(" ", *words)

    def _hash(self) -> Column:
        return xxhash64("id", lit(next(self._throws)))
