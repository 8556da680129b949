"""Brute-force reference versions of the text operators. Documents are `(doc_id, text)` pairs."""

import base64
import hashlib
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens, length):
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def shingles(tokens, length):
    return set(ngrams(tokens, min(length, len(tokens)))) if tokens else set()


def covered_positions(starts, length):
    return {start + offset for start in starts for offset in range(length)}


def span_positions(spans):
    return {position for start, end in spans for position in range(start, end)}


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def connected_components(n_nodes, edges):
    """Label each node with the smallest index in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def cluster_by_jaccard(sets, threshold_percent=80):
    return connected_components(
        len(sets),
        (
            (i, j)
            for (i, left), (j, right) in combinations(enumerate(sets), 2)
            if left and 100 * len(left & right) >= threshold_percent * len(left | right)
        ),
    )


def repeated_positions(docs, length):
    """Return word positions in repeated n-grams per document, with and without first occurrences."""
    counts = Counter(ngram for _, text in docs for ngram in ngrams(words(text), length))
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        repeated_starts, subsequent_starts = [], []
        for start, ngram in enumerate(ngrams(words(text), length)):
            repeated_starts += [start] * (counts[ngram] > 1)
            subsequent_starts += [start] * (ngram in seen)
            seen.add(ngram)
        result[doc_id] = covered_positions(repeated_starts, length), covered_positions(
            subsequent_starts, length
        )
    return result


def remove_similar_lines(docs, shingle_size=8):
    lines = [
        (doc_id, line_number, line)
        for doc_id, text in sorted(docs)
        for line_number, line in enumerate((text or "").split("\n"))
    ]
    shingle_sets = [
        shingles(lower(line).strip(" \t\v\f\r"), shingle_size) for _, _, line in lines
    ]
    retained_lines = {doc_id: [] for doc_id, _ in docs}
    for index, representative in enumerate(cluster_by_jaccard(shingle_sets)):
        if index == representative:
            retained_lines[lines[index][0]].append(lines[index][2])
    return {
        doc_id: None if text is None else "\n".join(retained_lines[doc_id])
        for doc_id, text in docs
    }


def quality_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    n_repeat_words = len(
        covered_positions(
            [i for i, ngram in enumerate(ngrams(tokens, 3)) if counts[ngram] > 1], 3
        )
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    }


def measure_contamination(text, items, config):
    """Return a document's word count, matched word positions and matched benchmark item IDs."""

    def tokenize(content):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(content))

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        for probe in shingles(item_tokens, config.window_words or len(item_tokens)):
            shingle_size = min(config.shingle_words, len(probe))
            window_size = min(len(probe), len(doc_tokens))
            probe_shingles = set(ngrams(probe, shingle_size))
            min_overlap = math.ceil(
                Fraction(str(config.containment)) * len(probe_shingles)
            )
            for start, window in enumerate(ngrams(doc_tokens, window_size)):
                overlap = len(probe_shingles.intersection(ngrams(window, shingle_size)))
                if window == probe or (not config.verbatim and overlap >= min_overlap):
                    hit_positions |= covered_positions([start], window_size)
                    matched_ids.add(item_id)
    return len(doc_tokens), hit_positions, sorted(matched_ids - {None})


def allocate_by_water_filling(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, cap sources at `max_epochs` and redistribute the excess."""
    targets, unallocated_sources = {}, set(sizes)
    while unallocated_sources:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        total_weight = sum(weights[source] for source in unallocated_sources)
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in unallocated_sources
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        unallocated_sources -= set(targets)
    return targets


def unigram_scores(docs, is_held_out):
    """Return total, in-vocabulary and training token counts and log10 probability per document."""
    tokens_by_doc = {doc_id: [*words(lower(text)), None] for doc_id, text in docs}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = sum(counts.values())
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }
