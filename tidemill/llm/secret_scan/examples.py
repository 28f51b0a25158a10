"""Generate synthetic labelled examples by injecting random secrets and hard negatives into corpus passages.

All credentials are randomly generated and do not grant access to anything.
"""

import string
import uuid
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import map_text_batches
from tidemill.llm.learning import hash_sample
from tidemill.llm.secret_scan.patterns import find_pattern_matches
from tidemill.workspace import materialize

_PASSAGE_CHARACTERS = 120

_ALPHANUMERIC = string.ascii_letters + string.digits

# API token prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "AIza ghp_ gho_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()
)

# Components of generated config key names.
_NAME_PREFIXES = "access admin api app auth client db private service session signing smtp user".split()
_SECRET_NAMES = (
    "credential key pass passphrase passwd password pwd secret token".split()
)
_NON_SECRET_NAMES = "class date file format host id label level mode name path port region timeout title url version".split()

# Key-value assignment formats, and prefixes that imply a secret without a key name.
_ASSIGNMENT_TEMPLATES = (
    "{}=",
    "{} = ",
    '{} = "',
    "{}='",
    "{}: ",
    '"{}": "',
    "export {}=",
    "--{} ",
    "the {} is ",
    "?{}=",
)
_CREDENTIAL_PREFIXES = (
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "postgres://admin:",
    "https://deploy:",
)

_PLACEHOLDERS = (
    "${SECRET}",
    "<hidden>",
    "****",
    "None",
    "null",
    "true",
    "required",
    "os.environ",
    "getpass()",
)


def _random_string(
    chance: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))


def _random_standalone_secret(chance: Random) -> str:
    """Generate a value that is recognisable as a secret in any context."""
    return chance.choice(
        [
            chance.choice(_TOKEN_PREFIXES)
            + _random_string(chance, _ALPHANUMERIC, 20, 48),
            chance.choice(["AKIA", "ASIA"])
            + _random_string(chance, string.ascii_uppercase + "234567", 16, 16),
            _random_string(chance, _ALPHANUMERIC, 24, 64),
            _random_string(chance, _ALPHANUMERIC + "+/", 32, 64)
            + "=" * chance.randint(0, 2),
            "eyJ"
            + ".".join(
                _random_string(chance, _ALPHANUMERIC + "_-", 16, 60) for _ in range(3)
            ),
        ]
    )


def _random_password(chance: Random) -> str:
    """Generate a value that is recognisable as a secret only from its key name."""
    alphabet = chance.choice(
        [_ALPHANUMERIC, _ALPHANUMERIC + "!#$%&*@", "0123456789abcdef"]
    )
    return (
        chance.choice(_ALPHANUMERIC[:6])
        + _random_string(chance, alphabet, 6, 22)
        + chance.choice(string.digits)
    )


def _random_hard_negative(chance: Random) -> str:
    """Generate a non-secret value whose digits or mixed case could cause a false positive."""
    words = chance.sample(_NAME_PREFIXES + _NON_SECRET_NAMES, chance.randint(2, 5))
    number = _random_string(chance, string.digits, 1, 4)
    return chance.choice(
        [
            str(uuid.UUID(int=chance.getrandbits(128))),
            _random_string(chance, string.digits, 1, 19),
            _random_string(chance, "0123456789abcdef", 6, 12),
            chance.choice(".-:").join(
                str(chance.randrange(256)) for _ in range(chance.randint(2, 4))
            ),
            f"+{chance.randrange(99)} ({chance.randrange(999)}) 555-{number}",
            f"{words[0]}.{number}@{words[1]}{chance.randrange(9)}.example.com",
            f"https://{words[0]}.example.org/{'/'.join(words[1:])}/{number}",
            chance.choice("_-/").join([*words, number]),
            "_".join(words).upper(),
            words[0] + "".join(map(str.title, words[1:])) + chance.choice(["", number]),
            words[0],
        ]
    )


def _random_assignment_prefix(chance: Random, names: list[str]) -> str:
    prefix = chance.choice(_NAME_PREFIXES)
    name = chance.choice(names)
    key = chance.choice(
        [name, f"{prefix}_{name}", f"{prefix}_{name}".upper(), prefix + name.title()]
    )
    return chance.choice(_ASSIGNMENT_TEMPLATES).format(key)


def _random_statement(chance: Random) -> tuple[str, str, bool]:
    """Generate a random `(prefix, value, is_secret)` tuple."""
    secret = chance.choice([_random_standalone_secret, _random_password])(chance)
    return chance.choice(
        [
            ("", _random_standalone_secret(chance), True),
            (_random_assignment_prefix(chance, _SECRET_NAMES), secret, True),
            (
                chance.choice(
                    [
                        *_CREDENTIAL_PREFIXES,
                        *(
                            _random_assignment_prefix(chance, _SECRET_NAMES)
                            for _ in range(4)
                        ),
                    ]
                ),
                secret,
                True,
            ),
            (
                _random_assignment_prefix(chance, _SECRET_NAMES),
                chance.choice([*_PLACEHOLDERS, *_NON_SECRET_NAMES]),
                False,
            ),
            (
                _random_assignment_prefix(chance, _NON_SECRET_NAMES),
                _random_hard_negative(chance),
                False,
            ),
            ("", _random_hard_negative(chance), False),
        ]
    )


def _inject_statements(passage: str, variant: int) -> dict:
    """Insert one inline statement or several newline-separated ones, and return the text and its secret spans."""
    rng = Random(f"{variant} {passage}")
    insert_at = rng.choice(
        [0, *(index + 1 for index, character in enumerate(passage) if character == " ")]
    )
    text = passage[:insert_at]
    remainder = passage[insert_at:]
    secrets = []
    count, separator = rng.choice([(1, " "), (1, " "), (1, ", "), (1, ". "), (3, "\n")])
    for prefix, value, is_secret in (_random_statement(rng) for _ in range(count)):
        suffix = (
            "@db.example.com"
            if "://" in prefix
            else prefix[-1] if prefix.endswith(('"', "'")) else ""
        )
        secrets += [(len(text + prefix), len(text + prefix + value))] * is_secret
        text += prefix + value + suffix + separator
    for offset, segment in ((0, passage[:insert_at]), (len(text), remainder)):
        secrets += [
            (offset + match.start("value"), offset + match.end())
            for _, match in find_pattern_matches(segment)
        ]
    return {"text": text + remainder, "secrets": secrets}


def planted_examples(docs: DataFrame, count: int = 4000) -> DataFrame:
    """Generate about `count` rows of `text` and `secrets` from passages of up to `count` documents.

    The passages give the tagger in-domain examples of non-secret text. Any regex matches they already
    contain are also labelled as secrets. Empty input produces no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - _PASSAGE_CHARACTERS, F.lit(1))
        ).cast("int")
        + 1
    )
    passages = hash_sample(
        docs.select(F.substring(text, start, _PASSAGE_CHARACTERS).alias("text")),
        "text",
        count,
    )
    passages = materialize(passages.distinct(), "passages")
    variants = range(count // max(passages.count(), 1))

    def generate_examples(texts: list[str]) -> dict:
        return {
            "examples": [
                [_inject_statements(passage, variant) for variant in variants]
                for passage in texts
            ]
        }

    schema = "examples array<struct<text: string, secrets: array<struct<start: bigint, end: bigint>>>>"
    return passages.select(
        F.inline_outer(map_text_batches("text", generate_examples, schema)["examples"])
    )
