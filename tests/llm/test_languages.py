import zlib
from itertools import product

import numpy as np
import pytest

from strandline.llm import queries
from strandline.llm.languages import MAX_LANGUAGES, LanguageProfiles, select_mixtures
from tests.llm.samples import DOCUMENTS, generate_text


def test_document_languages_handles_edge_cases(spark, corpus):
    rows = queries.document_languages(spark, corpus).collect()
    assert len(rows) == len(DOCUMENTS) and all(0 <= row.score <= 1 for row in rows)
    rows_by_id = {row.doc_id: row for row in rows}
    for doc_id, _, lang in DOCUMENTS[:66]:
        assert (rows_by_id[doc_id].lang_pred, rows_by_id[doc_id].held_out) == (
            lang,
            zlib.crc32(b"%d" % doc_id) % 3 == 1,
        )
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        108,
        110,
        111,
        112,
        None,
    }


def test_second_language_requires_likelihood_gain_above_penalty(spark, as_documents):
    training = [
        (generate_text(n, 300, lang), lang) for n in range(20) for lang in ("en", "de")
    ]
    profiles = LanguageProfiles.fit(
        spark.createDataFrame(training, "text string, lang string")
    )
    major = generate_text("major", 400, "de")
    minor = generate_text("minor", 200)
    documents = as_documents([f"{major} {minor}", f"{major} {minor[:20]}"])
    mixed, mostly_german = sorted(profiles.identify(documents).collect())
    share = len(major.encode()) / len((major + minor).encode())
    assert mixed.mixture == [
        ("de", pytest.approx(share, abs=0.03)),
        ("en", pytest.approx(1 - share, abs=0.03)),
    ]
    assert mixed.score == pytest.approx(share, abs=0.03)
    assert mostly_german.mixture == [("de", 1)]
    assert all(
        row.mixture == [("de", 1)]
        for row in profiles.identify(documents, penalty=1e6).collect()
    )


def test_language_is_undetermined_without_training_labels(spark, as_documents):
    profiles = LanguageProfiles.fit(
        spark.createDataFrame([("some text", None)], "text string, lang string")
    )
    assert profiles.identify(as_documents(["some text"])).collect() == [
        (0, "und", 0, [])
    ]


def test_ties_are_broken_by_training_document_count(spark, as_documents):
    training = [("same text", lang) for lang in ("aa", "zz", "zz")]
    profiles = LanguageProfiles.fit(
        spark.createDataFrame(training, "text string, lang string")
    )
    assert profiles.identify(as_documents(["same text"])).first().lang_pred == "zz"


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageProfiles.fit(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'text' AS text"
            )
        )


def test_select_mixtures_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    penalty = 2.0
    texts = []
    for n_segments in rng.integers(1, 40, 30):
        segment_langs = rng.choice(3, n_segments, p=rng.dirichlet([0.5] * 3))
        texts.append(
            np.exp(
                -rng.uniform(4, 8, (3, n_segments))
                * (np.arange(3)[:, None] != segment_langs)
            )
        )

    def fit_mixture(likelihoods, mask):
        weights = np.array(mask) / sum(mask)
        for _ in range(100):
            weights = weights * (likelihoods / (weights @ likelihoods)).mean(axis=1)
        return (
            np.log(weights @ likelihoods).sum()
            - sum(mask) * penalty * np.log1p(likelihoods.shape[1]),
            weights.tolist(),
        )

    expected = [
        max(fit_mixture(text, mask) for mask in product([0, 1], repeat=3) if any(mask))[
            1
        ]
        for text in texts
    ]
    actual = select_mixtures(
        np.hstack(texts), np.array([text.shape[1] for text in texts]), penalty
    )
    assert actual.T == pytest.approx(np.array(expected), abs=1e-4)
