"""Naive reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from math import log10


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words((text or "").encode().lower().decode())


def ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text):
    tokens = lowercase_words(text)
    return set(ngrams(tokens, min(5, len(tokens)))) if tokens else set()


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(documents, min_percent):
    """Cluster (doc_id, text) rows by Jaccard similarity and return (doc_id, n_shingles, component_id, kept)."""
    shingle_sets = [shingles(text) for _, text in documents]
    inverted_index = defaultdict(list)
    edges = []
    for row, shingle_set in enumerate(shingle_sets):
        for other, n_shared in Counter(
            other for shingle in shingle_set for other in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= min_percent * (
                len(shingle_set) + len(shingle_sets[other]) - n_shared
            ):
                edges.append((other, row))
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    component_by_row = connected_components(range(len(shingle_sets)), edges)
    doc_ids = defaultdict(list)
    for row, (doc_id, _) in enumerate(documents):
        doc_ids[component_by_row[row]] += [doc_id] * (doc_id is not None)
    labels = [
        min(doc_ids[component_by_row[row]], default=None)
        for row in range(len(shingle_sets))
    ]
    return [
        (doc_id, len(shingle_set), label, doc_id == label)
        for (doc_id, _), shingle_set, label in zip(documents, shingle_sets, labels)
    ]


def remove_repeated_spans(texts, width):
    """Yield the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + width])
        for text in encoded
        for pos in range(len(text) - width + 1)
    )
    for text in encoded:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if counts[hash(text[pos : pos + width])] > 1:
                removal_mask[pos : pos + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed).

    A text fails if it is too short or too repetitive.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 8))
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams(tokens, 8))
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def unigram_scores(training_texts, texts):
    """Yield (n_tokens, n_known, training token count, log10 probability) for each text, using add-one smoothing."""
    counts = Counter(
        token for text in training_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total()
    for text in texts:
        freqs = [counts.get(token, 0) for token in [*lowercase_words(text), None]]
        yield len(freqs), sum(map(bool, freqs)), total, sum(
            log10((n + 1) / (total + len(counts) + 1)) for n in freqs
        )


def substring_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_char != text_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
