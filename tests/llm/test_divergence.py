"""Test the source divergence audit against a brute-force reference that sums over every term."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import duckdb
import pytest

from strandline.llm import queries, statements
from strandline.llm.divergence import TermCounts
from tests.llm.samples import DOCUMENTS, same_rows

SCHEMA = "text string, lang string, source string"


def expected_audit(rows, min_documents, top):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_shares(term_counts, vocab):
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab}

    def rank_values(group, values):
        ordered = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))
        return [(*group, *item, rank) for rank, item in enumerate(ordered, 1)]

    pairs, typical_terms = [], []
    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        lang_shares = compute_shares(sum(sources.values(), Counter()), vocab)
        by_source = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, shares in by_source.items():
            distances = {
                other: sum(abs(shares[t] - q[t]) for t in vocab)
                for other, q in by_source.items()
                if other != source
            }
            excess = {
                t: shares[t] - lang_shares[t]
                for t in vocab
                if sources[source][t] and shares[t] > lang_shares[t]
            }
            pairs += rank_values((lang, source), distances)
            typical_terms += rank_values((lang, source), excess)[:top]
    return pairs, typical_terms


def synthetic_rows():
    rng = random.Random(2)
    words = ["".join(letters) for letters in product("aBéÉ𝒳ｚ", repeat=3)]
    for _ in range(300):
        source = rng.choice(["hot"] * 6 + ["a", "b", "é", "𝒳", "ｚ", "", None])
        text = "".join(
            word + rng.choice(" _1\n@[`{")
            for word in rng.choices(words, range(len(words)), k=40)
        )
        yield text, rng.choice(["x", "x", "y", None]), source
    yield from [
        (None, "x", "silent"),
        ("12 34", "x", "digits"),
        ("rare", "z", "one"),
        ("", "z", "two"),
    ]
    yield from [("alone", "w", "only")] * 4
    yield from (
        (text, lang, f"source {n % 3}") for n, (_, text, lang) in enumerate(DOCUMENTS)
    )


@pytest.fixture(scope="module")
def audited(spark):
    rows = list(synthetic_rows())
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS count", "3 AS rank"
    )
    return TermCounts.of(documents, min_documents=4), *expected_audit(rows, 4, top=7)


@pytest.mark.parametrize("block_terms, panel_sources", [(512, 32), (70, 3)])
def test_distances_match_reference_across_block_and_panel_sizes(
    audited, block_terms, panel_sources
):
    counts, expected, _ = audited
    assert ("z", "one", "two", 0, 1) in expected
    assert same_rows(counts.source_distances(block_terms, panel_sources), expected)


def test_typical_terms_match_reference_including_ties(audited):
    counts, _, expected = audited
    assert same_rows(counts.typical_terms(top=7), expected)


def test_shares_avoid_int64_overflow(spark):
    count, total = 7 * 10**13 + 1, 3 * 10**14
    counts = spark.createDataFrame(
        [("x", "a", b"t", count, count)], "lang source term count lang_count".split()
    )
    groups = spark.createDataFrame(
        [("x", "a", total, 7 * total, 9)],
        "lang source total lang_total n_terms".split(),
    )
    source_share, lang_share = (
        10**9 * (count + 5) // (n + 45) for n in (total, 7 * total)
    )
    assert (
        TermCounts(counts, groups, 5).typical_terms().first().value
        == source_share - lang_share
    )


def test_query_matches_reference_sql(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(statements.SOURCE_DIVERGENCE).fetchall()
    assert {row[2] for row in expected} == {"pair", "term"}
    assert same_rows(queries.source_divergence(spark, data_dir), expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.source_divergence(spark, empty_corpus).isEmpty()
