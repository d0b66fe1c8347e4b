"""Slow Python reference implementations that share no code or regex patterns with the library."""

from __future__ import annotations

import hashlib
import math
import string
import unicodedata
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import groupby

import numpy as np

WHITE_SPACE = " \t\n\v\f\r"
LINE_BREAKS = "\n\r\x85  "


def word_flags(text: str) -> list[bool]:
    flags, has_base_char = [], False
    for char in text:
        category = unicodedata.category(char)
        has_base_char = (
            category.startswith("L")
            or category == "Nd"
            or (category == "Mn" and has_base_char)
        )
        flags.append(has_base_char or char == "_")
    return flags


def strip_link_prefix(text: str) -> str:
    prefixes = ("https://www.", "http://www.", "https://", "http://", "www.")
    return text.removeprefix(
        next((prefix for prefix in prefixes if text.startswith(prefix)), "")
    )


def strip_mentions(text: str) -> str:
    text = text.strip(" ")
    flags = [*word_flags(text), False]
    output_chars = []
    start = 0
    while start < len(text):
        end = start
        while end < len(text) and text[end] == "@":
            end += 1
        while start < end < len(text) and text[end] not in LINE_BREAKS:
            end += 1
            if flags[end - 1] != flags[end]:
                start = end
                break
        else:
            output_chars.append(text[start])
            start += 1
    return "".join(output_chars)


def strip_hashtags(text: str) -> str:
    output_chars, in_tag = [], False
    for char in text.strip(" "):
        in_tag = char == "#" or (in_tag and char not in WHITE_SPACE)
        if not in_tag:
            output_chars.append(char)
    return "".join(output_chars)


def drop_short_words(text: str) -> str:
    segments, after_short_word = [], False
    for is_word, group in groupby(
        zip(word_flags(text), text), key=lambda pair: pair[0]
    ):
        segment = "".join(char for _, char in group)
        if not is_word and after_short_word and segment[0] in WHITE_SPACE:
            segment = segment[1:]
        after_short_word = is_word and len(segment) <= 2 and segment.isascii()
        if not after_short_word:
            segments.append(segment)
    return "".join(segments)


def tokens(text: str | None, stop_words: Collection[str]) -> list[str]:
    cleaned = strip_hashtags(strip_mentions(strip_link_prefix(text or "")))
    words = (
        "".join(chars)
        for is_letter, chars in groupby(cleaned, key=string.ascii_letters.__contains__)
        if is_letter
    )
    return [
        word.lower()
        for word in words
        if len(word) >= 3 and word.lower() not in stop_words
    ]


def count_matrix(
    token_lists: Sequence[Sequence[str]], terms: Sequence[str]
) -> np.ndarray:
    term_index = {term: index for index, term in enumerate(terms)}
    matrix = np.zeros((len(token_lists), len(terms)))
    for row, doc_tokens in enumerate(token_lists):
        for term, count in Counter(doc_tokens).items():
            if term in term_index:
                matrix[row, term_index[term]] = count
    return matrix


def bucket(key: int) -> int:
    """Hash the key to a bucket from 0 to 99; buckets 80 and above form the holdout set."""
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100


def naive_bayes(rows: Sequence[tuple[float, list[str]]], max_terms: int = 2000):
    """Fit a binary classifier on ``(label, tokens)`` rows; return the vocabulary and a function from tokens to label."""
    term_freq = Counter(word for _, doc in rows for word in doc)
    doc_freq = Counter(word for _, doc in rows for word in set(doc))
    terms = sorted(
        (word for word in doc_freq if doc_freq[word] >= 5),
        key=lambda word: (-term_freq[word], word),
    )
    terms = set(terms[:max_terms])
    counts = [
        Counter(w for y, doc in rows if y == label for w in doc if w in terms)
        for label in (0, 1)
    ]
    log_priors = [math.log(1 + sum(y == label for y, _ in rows)) for label in (0, 1)]
    totals = [class_counts.total() + len(terms) for class_counts in counts]

    def score(label: int, doc: list[str]) -> float:
        return log_priors[label] + sum(
            math.log((counts[label][w] + 1) / totals[label]) for w in doc if w in terms
        )

    return terms, lambda doc: float(score(1, doc) > score(0, doc))


def weighted_f1(pairs: Iterable[tuple[float, float]]) -> float:
    """Compute the support-weighted F1 score from ``(label, prediction)`` pairs."""
    pairs = list(pairs)
    support = Counter(pair[0] for pair in pairs)
    predicted = Counter(pair[1] for pair in pairs)
    correct = Counter(label for label, prediction in pairs if label == prediction)
    return sum(
        n * 2 * correct[label] / (n + predicted[label]) for label, n in support.items()
    ) / len(pairs)


def roc_auc(
    positive_scores: Sequence[float], negative_scores: Sequence[float]
) -> float:
    differences = np.subtract.outer(positive_scores, negative_scores)
    return float(((differences > 0) + (differences == 0) / 2).mean())


def svm_lower_bound(
    counts: np.ndarray, labels: np.ndarray, penalty: float, n_steps: int = 1500
) -> float:
    """Compute a lower bound on the SVM objective by projected gradient ascent on its dual."""
    signs = 2 * labels - 1
    stds = counts.std(axis=0, ddof=1)
    nonconstant = stds > 0
    signed_features = (
        (counts[:, nonconstant] - counts[:, nonconstant].mean(axis=0))
        / stds[nonconstant]
        * signs[:, None]
    )
    scale = penalty * len(signs)
    step_size = scale / np.linalg.norm(signed_features, 2) ** 2

    def project(point: np.ndarray) -> np.ndarray:
        low = -np.abs(point).max() - 1
        high = np.abs(point).max() + 1
        for _ in range(50):
            shift = (low + high) / 2
            low, high = (
                (shift, high)
                if np.clip(point - shift * signs, 0, 1) @ signs > 0
                else (low, shift)
            )
        return np.clip(point - shift * signs, 0, 1)

    dual = lookahead = np.zeros(len(signs))
    for iteration in range(n_steps):
        previous = dual
        dual = project(
            lookahead
            + step_size * (1 - signed_features @ (lookahead @ signed_features) / scale)
        )
        lookahead = dual + iteration / (iteration + 3) * (dual - previous)
    weights = dual @ signed_features / scale
    return float(dual.mean() - penalty / 2 * weights @ weights)


def softmax_fit(
    counts: np.ndarray, labels: np.ndarray, l1: float, l2: float, n_steps: int = 400
):
    """Fit elastic-net softmax regression on standardised counts; return a function from counts to probabilities."""
    means = counts.mean(axis=0)
    stds = np.maximum(counts.std(axis=0, ddof=1), 1e-12)
    features = (counts - means) / stds
    targets = np.eye(int(labels.max()) + 1)[labels.astype(int)]
    step_size = 2 * len(labels) / np.linalg.norm(features, 2) ** 2
    weights, intercepts = np.zeros((counts.shape[1], targets.shape[1])), np.log(
        targets.mean(axis=0)
    )

    def predict_proba(standardised: np.ndarray, weights: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(standardised @ weights + intercepts)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    lookahead = weights
    for iteration in range(n_steps):
        errors = (predict_proba(features, lookahead) - targets) / len(labels)
        updated = lookahead - step_size * features.T @ errors
        previous = weights
        weights = (
            np.sign(updated)
            * np.maximum(np.abs(updated) - step_size * l1, 0)
            / (1 + 2 * step_size * l2)
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
        intercepts = intercepts - errors.sum(axis=0)
    return lambda new_counts: predict_proba((new_counts - means) / stds, weights)
