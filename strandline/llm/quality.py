"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from strandline.functions.common import let
from strandline.llm.corpus import WORD_PATTERN, doc_id, text_or_empty

REPEAT_WINDOW = 8
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"

# Frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be at by this from or an have not
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de des du un une et en est que qui dans pour par sur au avec il
    el la los las de del que y en un una es se no por con para su al lo
""".split()

# The (numerator, denominator) count columns for each ratio.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Requires a count or ratio to lie between `low` and `high`, inclusive. A ratio with a zero denominator is 0."""

    measure: str
    low: float = -inf
    high: float = inf

    def holds(self) -> Column:
        is_ratio = self.measure in RATIOS
        value = (
            zeroifnull(try_divide(*RATIOS[self.measure]))
            if is_ratio
            else col(self.measure)
        )
        return value.between(self.low, self.high)


RULES = (
    Rule("n_words", low=20),
    Rule("word_length", low=3, high=10),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("letter_word_ratio", low=0.7),
    Rule("capital_ratio", high=0.4),
    Rule("repeat_word_ratio", high=0.3),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's doc_id, text counts, failed_rules (as measure names) and kept.

    All counts are 0 for a null or blank text, so the default rules reject it. Languages not covered by
    `STOP_WORDS` need their own `stop_words`.
    """
    return _apply_rules(documents, doc_id(), rules, stop_words)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass every rule."""
    return (
        _apply_rules(documents, struct("*").alias("document"), rules, stop_words)
        .where("kept")
        .select("document.*")
    )


def _apply_rules(
    documents: DataFrame,
    passthrough: Column,
    rules: Sequence[Rule],
    stop_words: Sequence[str],
) -> DataFrame:
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    # Unpack with a generator so the optimizer cannot duplicate the counting in every rule of a downstream filter.
    counts = inline(
        transform(
            array(words),
            lambda bound_words: _compute_text_counts(text, bound_words, stop_words),
        )
    )
    failed_rules = array_compact(
        array(*[when(~rule.holds(), rule.measure) for rule in rules]).cast(
            "array<string>"
        )
    )
    return documents.select(passthrough, counts).withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def _compute_text_counts(
    text: Column, words: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_variants = {
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    }

    def filter_by_regex(items: Column, pattern: str) -> Column:
        return F.filter(items, lambda item: item.rlike(pattern))

    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                let(_hash_word_windows(words), _count_repeated_window_words),
            ).otherwise(0),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_word_variants)))
            ),
            "n_letter_words": size(filter_by_regex(words, r"\p{L}")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(filter_by_regex(lines, _BULLET_LINE)),
            "n_ellipsis_lines": size(filter_by_regex(lines, _ELLIPSIS_LINE)),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(filter_by_regex(split(text, "\n"), WORD_PATTERN), build_counts)


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `REPEAT_WINDOW` words."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item.window.isin(
                get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
