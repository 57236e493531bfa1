import random

from strandline.llm import queries
from strandline.llm.quality import Rule, assess_quality, drop_low_quality
from tests.llm import models
from tests.llm.samples import DOCUMENTS, generate_text, same_rows


def test_quality_rules_handles_edge_cases(spark, corpus):
    actual = queries.quality_rules(spark, corpus)
    expected = [(doc_id, *models.quality_counts(text)) for doc_id, text, _ in DOCUMENTS]
    assert same_rows(actual.drop("kept", "failed_rules"), expected)
    assert actual.where("base_failed AND kept").isEmpty()


def test_overlapping_repeats_are_counted_once(as_documents):
    texts = [" ".join(random.Random(n).choices("ab", k=n)) for n in range(70)] + [
        "a " * 8,
        "a " * 9,
    ]
    actual = assess_quality(as_documents(texts)).select("doc_id", "n_repeat_words")
    assert same_rows(
        actual, [(n, models.quality_counts(text)[4]) for n, text in enumerate(texts)]
    )


def test_low_quality_texts_fail_expected_rules(as_documents):
    words = generate_text(1, 120).split()
    failing_texts = {
        "n_words": " ".join(words[:19]),
        "word_length": " ".join(word * 4 for word in words),
        "symbol_ratio": " | ".join(words),
        "stop_word_ratio": "x ".join(words),
        "letter_word_ratio": " 1234 ".join(words),
        "capital_ratio": " ".join(words).upper(),
        "repeat_word_ratio": " ".join(words + words[:40]),
        "dup_line_ratio": " ".join(words) + "\nhome" * 5,
        "bullet_line_ratio": "\n- ".join(words),
        "ellipsis_line_ratio": "...\n".join(words),
    }
    clean, *rows = sorted(
        assess_quality(
            as_documents([" ".join(words), *failing_texts.values()])
        ).collect()
    )
    assert clean.kept and not clean.failed_rules
    assert all(
        metric in row.failed_rules and not row.kept
        for metric, row in zip(failing_texts, rows)
    )


def test_custom_rules_filter_without_shuffle_or_python_udfs(as_documents, capsys):
    documents = as_documents(["a", "a b", "a b c", "a b c d", None])
    filtered = drop_low_quality(documents, [Rule("n_words", 2, 3)])
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 2]
    assert drop_low_quality(documents, []).count() == 5
    filtered.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
