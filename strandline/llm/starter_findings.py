"""Synthetic labelled findings for training a secret scanner until verified findings are available.

All values are generated from hashes, following the published formats of common credentials and of
the non-secret strings that most often cause false positives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    inline,
    left,
    lit,
    lower,
    regexp_replace,
    repeat,
    replace,
    right,
    rpad,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
)

# Context templates, with {} as the placeholder for the value.
_SECRET_CONTEXTS = [
    'api_key = "{}"\n',
    "password={} ",
    "the token is {}. ",
    "Authorization: Bearer {}\n",
    '"client_secret": "{}",',
    "export ACCESS_TOKEN={}\n",
    "with key {} and",
    "DB_PASSWORD: {}",
    "refreshToken:  '{}',",
    "secret    = {}\n",
]
_PASSWORD_CONTEXTS = [
    "password={} ",
    'passwd = "{}"\n',
    "adminPassword:   {}\n",
    "'pwd' => '{}',",
]
_URL_PATH_CONTEXTS = [
    "https://files.example.org/share/{}/view",
    "example.com/watch/{} ",
    "see www.example.net/p/{}.",
]
_WEBHOOK_CONTEXTS = [
    "https://hooks.example.com/T01/B02/{} ",
    "/api/webhooks/81726354/{}\n",
]
_HARMLESS_CONTEXTS = [
    "commit {}\n",
    'checksum = "{}"\n',
    "sha256:{} ",
    '"request_id": "{}",',
    "your order {} has",
    "the hash is {}. ",
    "static/{}.png ",
]
_NEUTRAL_CONTEXTS = [
    "and then {} was",
    "{} of the",
    "as shown.\n{}\n",
    "one, {}, two",
    "at last {}.",
    "a | {} | b",
]
_ASSIGNMENT_CONTEXTS = ['value = "{}"\n', "name: {}\n", "?page={} "]
_CODE_CONTEXTS = ["new {}(", "\n{} = 1", "call {}(x)"]
_LOGIN_CONTEXTS = ["postgres://admin:{}@db", "https://user:{}@host"]
_PATHS = ["", "", "web", "src/main.py", "deploy/.env", "config/settings.yml"]
_SAMPLE_PATHS = [*_PATHS, "tests/test_login.py", "docs/readme.md", "examples/setup.sh"]
_PLACEHOLDERS = [
    "your_api_key_here_1",
    "REPLACE_WITH_YOUR_TOKEN",
    "changeme123",
    "example-key-01",
]
_PLACEHOLDERS += ["x" * 24, "0" * 32, "*" * 8]
# References that code and templates use instead of literal values, with {} as the placeholder for a name.
_REFERENCES = [
    "${{}}",
    "<{}>",
    "{{{}}}",
    "%({})s",
    "settings.{}",
    "get{}()",
    "self.{}",
    "os.environ[",
    "/run/{}.pem",
]
_NAME_PARTS = "Abstract Account Client Config Default Factory Handler Manager Request Server Service Widget".split()
_SYLLABLES = """
    a ai an ar as au be ble ch ci do ein en er es eux ge ha he ie in ing it la le lich ll ly ment mi nd nt o on or
    os ou pa pf que ra re rr sch sh st ta te th tion tre tz ung ver vi wh zu
""".split()


def _random_int(salt: str, limit: int) -> Column:
    return expr(f"int(pmod(xxhash64(id, '{salt}'), {limit}))")


def _random_choice(options: list[str], salt: str) -> Column:
    return split(lit("\0".join(options)), "\0")[_random_int(salt, len(options))]


def _concat_random_choices(
    options: list[str], n_parts: int, separator: str = ""
) -> Column:
    return concat_ws(
        separator, *[_random_choice(options, f"part {n}") for n in range(n_parts)]
    )


def _random_string(
    char_class: str, min_length: int, max_length: int, prefixes: str = ""
) -> Column:
    """Generate one of the comma-separated prefixes followed by random characters from a regex character class."""
    characters = regexp_replace("noise", f"[^{char_class}]", "")
    length = min_length + _random_int("length", max_length - min_length + 1)
    return concat(
        _random_choice(prefixes.split(","), "prefix"), left(characters, length)
    )


def _finding_templates() -> list[tuple[bool, Column, list[str], list[str]]]:
    """Return an (is_secret, value, contexts, paths) template for each type of finding."""
    general_contexts = _SECRET_CONTEXTS + _NEUTRAL_CONTEXTS * 2 + _ASSIGNMENT_CONTEXTS
    hex_string = _random_string("0-9a-f", 16, 64)
    base64_string = _random_string("A-Za-z0-9+/", 20, 64)
    password = concat(
        _random_string("A-Za-z0-9", 7, 16), _random_int("digit", 10).cast("string")
    )
    passphrase = concat(
        _concat_random_choices(_SYLLABLES, 4),
        _random_int("year", 3000).cast("string"),
        _random_choice(["", "!", "#"], "mark"),
    )
    key_block = concat(
        lit("-----BEGIN PRIVATE KEY-----\n"),
        "noise",
        lit("\n-----END PRIVATE KEY-----"),
    )
    uuid = regexp_replace(
        _random_string("0-9a-f", 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    word = left(_concat_random_choices(_SYLLABLES, 12), 16 + _random_int("length", 8))
    symbol_password = translate(
        _random_string("A-Za-z0-9+/", 8, 20), "+/QXZqxzJj", "@!.(&#^$~?"
    )
    leet_passphrase = translate(initcap(passphrase), "aos", "@0$")
    reference = replace(
        _random_choice(_REFERENCES, "reference"),
        lit("{}"),
        _concat_random_choices(_NAME_PARTS, 2),
    )
    short_word = left(word, 6 + _random_int("short", 7))
    sentence = concat_ws(
        " ", initcap(short_word), lower(_concat_random_choices(_NAME_PARTS, 2, " "))
    )
    sentence = replace(
        sentence, lit(" "), _random_choice([" ", " ", "_", "-"], "blank")
    )
    return [
        (True, _random_string("A-Z0-9", 16, 16, "AKIA,ASIA"), general_contexts, _PATHS),
        (True, _random_string("A-Z2", 16, 16, "AKIA,ASIA"), general_contexts, _PATHS),
        (
            True,
            concat(lit("AKIA"), upper(rpad(word, 16, "q"))),
            general_contexts,
            _PATHS,
        ),
        (
            True,
            _random_string(
                "A-Za-z0-9", 20, 48, "ghp_,glpat-,xoxb-,sk_live_,sk-,AIza,eyJ"
            ),
            general_contexts,
            _SAMPLE_PATHS,
        ),
        (True, hex_string, _SECRET_CONTEXTS, _PATHS),
        (True, _random_string("0-9a-f", 10, 24), _SECRET_CONTEXTS, _PATHS),
        (True, _random_string("0-9a", 10, 24), _SECRET_CONTEXTS, _PATHS),
        (True, base64_string, general_contexts, _PATHS),
        (True, password, _SECRET_CONTEXTS + _LOGIN_CONTEXTS, _PATHS),
        (True, passphrase, _SECRET_CONTEXTS + _LOGIN_CONTEXTS, _PATHS),
        (
            True,
            symbol_password,
            _SECRET_CONTEXTS + _PASSWORD_CONTEXTS + _LOGIN_CONTEXTS,
            _PATHS,
        ),
        (
            True,
            leet_passphrase,
            _SECRET_CONTEXTS + _PASSWORD_CONTEXTS + _LOGIN_CONTEXTS,
            _PATHS,
        ),
        (
            True,
            _random_string("A-Za-z", 10, 20),
            _SECRET_CONTEXTS + _PASSWORD_CONTEXTS + _LOGIN_CONTEXTS,
            _PATHS,
        ),
        (True, uuid, _SECRET_CONTEXTS, _PATHS),
        (True, _random_string("A-Za-z0-9", 20, 48), _WEBHOOK_CONTEXTS, _PATHS),
        (True, key_block, general_contexts, _SAMPLE_PATHS),
        (False, _random_string("A-Za-z0-9", 16, 48), _URL_PATH_CONTEXTS, _SAMPLE_PATHS),
        (
            False,
            reference,
            _SECRET_CONTEXTS + _PASSWORD_CONTEXTS + _LOGIN_CONTEXTS,
            _SAMPLE_PATHS,
        ),
        (False, short_word, _SECRET_CONTEXTS + _PASSWORD_CONTEXTS, _SAMPLE_PATHS),
        (False, sentence, _SECRET_CONTEXTS + _PASSWORD_CONTEXTS, _PATHS),
        (False, hex_string, _HARMLESS_CONTEXTS + _NEUTRAL_CONTEXTS, _SAMPLE_PATHS),
        (False, base64_string, _HARMLESS_CONTEXTS, _SAMPLE_PATHS),
        (
            False,
            uuid,
            _HARMLESS_CONTEXTS + _NEUTRAL_CONTEXTS + _ASSIGNMENT_CONTEXTS,
            _SAMPLE_PATHS,
        ),
        (
            False,
            _random_string("0-9", 8, 24),
            _HARMLESS_CONTEXTS + _NEUTRAL_CONTEXTS * 2 + _ASSIGNMENT_CONTEXTS,
            _SAMPLE_PATHS,
        ),
        (False, passphrase, _HARMLESS_CONTEXTS + _ASSIGNMENT_CONTEXTS, _SAMPLE_PATHS),
        (False, upper(word), _NEUTRAL_CONTEXTS, _PATHS),
        (
            False,
            concat(left(word, lit(9)), initcap(right(word, lit(8)))),
            _NEUTRAL_CONTEXTS + _CODE_CONTEXTS,
            _PATHS,
        ),
        (
            False,
            _concat_random_choices(_NAME_PARTS, 3),
            general_contexts + _CODE_CONTEXTS,
            _SAMPLE_PATHS,
        ),
        (
            False,
            upper(_concat_random_choices(_NAME_PARTS, 3, "_")),
            general_contexts + _CODE_CONTEXTS,
            _SAMPLE_PATHS,
        ),
        (
            False,
            concat(
                lower(_concat_random_choices(_NAME_PARTS, 2, "/")),
                _random_string("0-9", 2, 8, "/,-,/v"),
            ),
            _NEUTRAL_CONTEXTS,
            _PATHS,
        ),
        (
            False,
            _random_choice(_PLACEHOLDERS, "placeholder"),
            general_contexts,
            _SAMPLE_PATHS,
        ),
        (
            False,
            repeat(
                _random_choice(["-", "_", "-+", "/"], "rule"),
                16 + _random_int("length", 40),
            ),
            _NEUTRAL_CONTEXTS,
            _PATHS,
        ),
    ]


def starter_findings(
    spark: SparkSession, n_findings: int = 9000, seed: int = 0
) -> DataFrame:
    """Generate (candidate, before, after, path, is_secret) rows. Different seeds produce different values."""
    templates = [
        struct(
            value.alias("candidate"),
            _random_choice(contexts, "context").alias("context"),
            _random_choice(paths, "path").alias("path"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, contexts, paths in _finding_templates()
    ]
    finding = coalesce(
        *[
            when(col("id") % len(templates) == i, template)
            for i, template in enumerate(templates)
        ]
    )
    digests = [sha2(concat_ws(" ", "id", lit(part)), 512) for part in range(6)]
    before = "split_part(context, '{}', 1) AS before"
    after = "split_part(context, '{}', 2) AS after"
    return (
        spark.range(seed << 32, (seed << 32) + n_findings, numPartitions=1)
        .withColumn("noise", regexp_replace(base64(unhex(concat(*digests))), r"\s", ""))
        .select(inline(array(finding)))
        .selectExpr("candidate", before, after, "path", "is_secret")
    )
