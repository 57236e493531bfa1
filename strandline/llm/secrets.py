"""Detect and redact credentials in text using only built-in SQL functions.

A permissive regex extracts candidates. A random forest trained on labelled findings then distinguishes
secrets from checksums, identifiers and placeholders based on their format and context. The scan is
a projection, so it needs no shuffle and no Python UDFs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from strandline.llm.corpus import doc_id, text_or_empty
from strandline.llm.forest import Forest, train_random_forest

MASK = "[REDACTED]"
# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

# Words and syllables that are common in identifiers, prose and placeholders but rare in random strings.
_DICTIONARY = """
    abstract access account application change client config connection content controller data default dummy
    example factory fake file handler here image index insert key list manager name number password placeholder
    replace request response sample secret server service string test token user value version xxx your
    able ble ent ion ing ment sch the tion ung ver an at ea ed en er es ha he in is it le ly nd nt on or ou re sh
    st te th ti wh
""".split()
# Keywords that typically precede a credential or a non-secret value.
_PASSWORD_WORDS = "pass passphrase passwd password pwd".split()
_SECRET_WORDS = [
    *"apikey auth authorization bearer credential key secret token".split(),
    *_PASSWORD_WORDS,
]
_HARMLESS_WORDS = "build checksum commit digest etag hash id md5 order revision sha sha1 sha256 uuid version".split()
# Key prefixes used by well-known services.
_ISSUER_PREFIX = r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN)"
# References rather than literal values: template placeholders, variables, file paths, and calls or lookups in code.
_REFERENCE = r"^([$%]?[{(<]|\$[A-Z_]+$|\.?\.?/[\w./-]+\.\w+$|[A-Za-z_]++[.(\[][A-Za-z_.()\[\]]*$)"

# Candidates: private key blocks, JWTs, URL passwords, values assigned to a secret keyword, other assigned values with
# a digit, long URL path segments and, unless they are plain words, values following a keyword and long tokens.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BLOCK = rf"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_WEB_TOKEN = r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
_BLANKS = r"[ \t]{0,8}"
_AFTER_OPERATOR = rf"[=:>]{_BLANKS}[\"']?"
_SECRET_WORD = rf"(?i:{'|'.join(_SECRET_WORDS)})"
_BARE_VALUE = r"""(?![=>:])[^\s"']{6,}(?<![.,;])"""
_WHOLE_VALUE = rf"""(?<=")[^"\n]{{6,}}+(?=")|(?<=')[^'\n]{{6,}}+(?=')|{_BARE_VALUE}"""
_ASSIGNED_VALUE = (
    rf"(?<={_SECRET_WORD}[\"']?{_BLANKS}[=:]?{_AFTER_OPERATOR})(?:{_WHOLE_VALUE})"
)
_URL_PASSWORD = r"(?<=://[\w.-]{0,32}:)[^\s/]{6,}(?=@)"
_VALUE_AFTER_KEYWORD = rf"(?=\S{{6}})(?!\p{{L}}\p{{Ll}}*+[.,;:!?)]*+(?!\S))(?<={_SECRET_WORD}(?: is)? ){_BARE_VALUE}"
_LONG_TOKEN = r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|(?<=\w\.)[a-z]{2,6}/)[\w+/-]++(?:={1,2}(?![\w\"']))?"
_SHORT_VALUE = r"(?=[A-Za-z_!#$%&*+-]*+\d)[\w!#$%&*+-]{8,}"
_VALUE_AFTER_OPERATOR = rf"(?<={_AFTER_OPERATOR})(?:{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN}|{_SHORT_VALUE})"
_VALUE = rf"{_KEY_BLOCK}|{_WEB_TOKEN}|{_VALUE_AFTER_OPERATOR}|{_VALUE_AFTER_KEYWORD}|{_LONG_TOKEN}"
CANDIDATE = rf"(?<![\w+-])(?:(?<!/)(?:{_VALUE})|(?<=/)[\w-]{{16,}}+)"
# The minimum match length bounds how many candidates can overlap one context window.
_MIN_CANDIDATE_LENGTH = 6


def _candidate_with_context(candidate: Column, nth: Column) -> Column:
    """Return a row's nth candidate with its `before` and `after` context, which may include other candidates.

    The context is built from adjacent segments because slicing by offset would rescan the document for each candidate.
    """
    steps = range(1, math.ceil(CONTEXT_CHARS / _MIN_CANDIDATE_LENGTH) + 1)
    left_parts = [
        part
        for step in steps
        for part in (get("gaps", nth - step + 1), get("candidate", nth - step))
    ]
    right_parts = [
        part
        for step in steps
        for part in (get("gaps", nth + step), get("candidate", nth + step))
    ]
    before = substring(
        concat_ws("", *reversed(left_parts)), -CONTEXT_CHARS, CONTEXT_CHARS
    )
    after = substring(concat_ws("", *right_parts), 1, CONTEXT_CHARS)
    return struct(
        candidate.alias("candidate"), before.alias("before"), after.alias("after")
    )


def finding_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a struct of numeric features from a candidate, its surrounding context and its source path."""
    candidate, path = text_or_empty(candidate), lower(text_or_empty(path))
    before = lower(
        regexp_replace(
            right(text_or_empty(before), lit(CONTEXT_CHARS)), "(?<=[a-z])(?=[A-Z])", " "
        )
    )
    after = lower(left(text_or_empty(after), lit(CONTEXT_CHARS)))
    length = greatest(F.length(candidate), lit(1))
    dictionary_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def is_preceded_by(keywords: list[str]) -> Column:
        return before.rlike(rf"(?<!\p{{L}})({'|'.join(keywords)})( is)?\W{{1,20}}$")

    features = {
        "length": length,
        "class_changes": match_rate(r"[a-z]+|[A-Z]+|\d+|[\W_]+"),
        "vowel_changes": match_rate("(?i)[aeiou][b-df-hj-np-tv-z]"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate(r"\d"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[/_-]"),
        "symbols": match_rate(r"[^\w\s/-]"),
        "plain_words": candidate.rlike(
            r"^\p{L}\p{Ll}*+([ ,_-]++\p{L}\p{Ll}*+)*+[.!?]?$"
        ),
        "reference": candidate.rlike(_REFERENCE),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(candidate), dictionary_pattern, "")) / length,
        "issuer_prefix": candidate.rlike(_ISSUER_PREFIX),
        "sample_path": path.rlike("test|example|sample|fixture|docs?/|readme"),
        "settings_path": path.rlike(r"\.env|config|setting|secret|credential|deploy"),
        "secret_word": is_preceded_by(_SECRET_WORDS),
        "password_word": is_preceded_by(_PASSWORD_WORDS),
        "harmless_word": is_preceded_by(_HARMLESS_WORDS),
        "assigned": before.rlike(f"{_AFTER_OPERATOR}$"),
        "in_path": before.endswith("/"),
        "in_webhook": before.rlike(r"hook\S*/$"),
        "used_as_name": after.rlike(r"^(\(| ?=|\.[a-z]{2,4}\b)"),
        "before_host": after.startswith("@"),
    }
    return struct(
        *[value.cast("double").alias(name) for name, value in features.items()]
    )


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret when the forest's predicted probability is at least `threshold`.

    `path_column` names the column holding each document's source path; it may be missing or null.
    """

    forest: Forest
    threshold: float = 0.5
    path_column: str = "source"

    @classmethod
    def fit(cls, findings: DataFrame) -> "SecretScanner":
        """Train on (candidate, before, after, path, is_secret) rows, ignoring those without a label."""
        features = finding_features(*map(col, ["candidate", "before", "after", "path"]))
        labelled = findings.where("is_secret IS NOT NULL")
        examples = labelled.select(
            inline(array(features)), col("is_secret").cast("double")
        )
        return cls(
            Forest.of(findings.sparkSession, train_random_forest(examples, "is_secret"))
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each document's doc_id, n_candidates, secrets and text, with secrets replaced by `MASK`.

        Secrets are reported by length, probability and SHA-256 fingerprint, never in plaintext.
        Null text has no candidates and stays null.
        """

        def summarize_finding(finding: Column) -> Column:
            length = F.length(finding.candidate)
            fingerprint = sha2(finding.candidate, 256)
            return struct(
                length.alias("length"),
                finding.probability.alias("probability"),
                fingerprint.alias("sha256"),
            )

        secrets = F.filter(
            arrays_zip("candidate", "probability"),
            lambda finding: finding.probability >= self.threshold,
        )
        return self._judged(documents, doc_id()).select(
            col("carried").alias("doc_id"),
            size("candidate").alias("n_candidates"),
            transform(secrets, summarize_finding).alias("secrets"),
            self._redacted().alias("text"),
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Return the documents with each secret in their text replaced by `MASK`."""
        redacted = col("carried").withField("text", self._redacted())
        return self._judged(documents, struct("*")).select(inline(array(redacted)))

    def _judged(self, documents: DataFrame, passthrough: Column) -> DataFrame:
        """Extract and score candidates, returning arrays of candidates, probabilities and the text around them.

        The `gaps` array is empty for documents without candidates.
        """
        path = (
            col(self.path_column)
            if self.path_column in documents.columns
            else lit(None)
        )
        n_candidates = size("candidate")
        features = transform(
            transform("candidate", _candidate_with_context),
            lambda finding: finding_features(
                finding.candidate, finding.before, finding.after, col("path")
            ),
        )
        return (
            documents.select(
                passthrough.alias("carried"), "text", path.cast("string").alias("path")
            )
            .withColumn(
                "candidate", regexp_extract_all(text_or_empty(), lit(CANDIDATE), 0)
            )
            .withColumn(
                "gaps",
                when(n_candidates > 0, split("text", CANDIDATE)).otherwise(array()),
            )
            .withColumn("features", features)
            .withColumn(
                "probability",
                expr(
                    f"transform(features, found -> {self.forest.probability_sql('found')})"
                ),
            )
        )

    def _redacted(self) -> Column:
        def mask_if_secret(candidate: Column, probability: Column) -> Column:
            return when(probability >= self.threshold, MASK).otherwise(candidate)

        parts = zip_with(
            "gaps",
            zip_with("candidate", "probability", mask_if_secret),
            lambda a, b: concat_ws("", a, b),
        )
        return when(size("candidate") > 0, array_join(parts, "")).otherwise(col("text"))
