"""Synthetic test data: text in two artificial languages, plus rows that cover edge cases."""

import random
from collections import Counter

_SYLLABLES = {
    "en": "th he in er an re on at st ing ly wh".split(),
    "de": "sch ung ein ü ö ß ge keit tz pf".split(),
}
_STOP_WORDS = {"en": "the of and to a".split(), "de": "der die und das mit".split()}


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(f"{seed} {lang}")

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def replace_random_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = "".join(rng.choices("bcdfg", k=6))
    return " ".join(words)


BENCHMARK_ITEMS = [
    (1, generate_text("item 1", 40)),
    (2, generate_text("item 2", 30, "de")),
    (None, generate_text("item 3", 25)),
    (4, None),
    (5, " ?! "),
]
# Dummy value for tests; not a real credential.
FAKE_TOKEN = "9f2c41d07be85a36c1f0d94e7a2b68c35d10e4f7"

DOCUMENTS = [
    *[
        (n, generate_text(n, 30 + 7 * n, lang), lang)
        for n, lang in enumerate(["en", "de", "en"] * 20)
    ],
    (100, generate_text(50, 380), "en"),
    (101, replace_random_words(generate_text(50, 380), 2, 1), "en"),
    (102, generate_text(50, 380).upper(), "en"),
    (
        103,
        f"{generate_text(103, 80)} {BENCHMARK_ITEMS[0][1]} {generate_text(-103, 80)}",
        "en",
    ),
    (
        104,
        f'{generate_text(104, 60)} token = "{FAKE_TOKEN}" {generate_text(-104, 60)}',
        "en",
    ),
    (105, generate_text("long", 40_000), "en"),
    (106, "a" * 70_000, None),
    (107, f"{generate_text(107, 12)}\n" * 9, "en"),
    (108, "12 34 ... 56 #*$", "de"),
    (109, "É é x y 𝒳\x00z\x0b\x0cw\r\n <|endoftext|> é ΣΑΣ", None),
    (110, None, None),
    (111, "", "en"),
    (112, " \t\n", "en"),
    (113, "two words", "en"),
    (114, "Two  words", "en"),
    *[(115, generate_text(115, 90), "en")] * 3,
    (116, generate_text("one text", 70), "en"),
    (116, generate_text("another text", 70), "en"),
    (None, generate_text("no id", 70), "en"),
    (None, generate_text(9, 93), "en"),
    (None, None, None),
    (-(2**63), generate_text("lowest id", 50), "en"),
]

_LARGE_PAGE = f"<html>\r\n\r\nWARC/1.1\r\n{generate_text('page', 400, 'de')}</html>"
PAGES = [
    *[
        (
            n,
            f"http://site{n % 5}.example.org/{n % 3}",
            f"<p>{generate_text(n, 10 * n)}</p>",
        )
        for n in range(40)
    ],
    *[(n, "https://www.Example.org/hot/", _LARGE_PAGE) for n in (50, 53, 51, 53, None)],
    *[(n, "http://example.org/hot", "x" * 999) for n in (60, 61)],
    *[(n, "http://example.org/hot#top", "é" * 500) for n in (62, 63)],
    (70, None, None),
    (71, "", ""),
    (-72, "not a url\r\nWARC-Type: other", "\x00"),
]


def same_rows(df, expected):
    return Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))
