"""Brute-force reference implementations of periodic runs and prefix tries."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(words: Sequence[str]) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run, trying every period in ascending order."""
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 4 + 1):
        for match in re.finditer(
            b"\x01+", (word_ids[period:] == word_ids[:-period]).tobytes()
        ):
            if len(match[0]) + period >= max(6, 4 * period):
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(
    words: Sequence[str], periodic_runs: Sequence[tuple[int, int, int]]
) -> str:
    dropped_indices = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def run_digests(words: Sequence[str]) -> tuple:
    periodic_runs = runs(words)
    top_run = max(periodic_runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in periodic_runs
    )
    return (
        len(periodic_runs),
        *top_run_stats,
        sha256(serialised_runs),
        sha256(collapsed(words, periodic_runs)),
    )


def trie_nodes(chats: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Return one row per distinct chat prefix. Each chat is a sequence of ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for chat_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(chat_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    n_leaves = defaultdict(int)
    words_saved = defaultdict(int)
    for prefix, chat_ids in ids_by_prefix.items():
        for ancestor in (prefix[:depth] for depth in range(len(prefix) + 1)):
            n_leaves[ancestor] += not children[prefix]
            words_saved[ancestor] += (
                (len(chat_ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
            )

    def build_row(prefix: tuple, chat_ids: list[int]) -> tuple:
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        terminal_digest = sha256(
            ",".join(
                str(chat_id)
                for chat_id in chat_ids
                if len(chats[chat_id]) == len(prefix)
            )
        )
        return (
            chat_ids[0],
            len(prefix),
            parent,
            len(chat_ids),
            len(children[prefix]),
            n_leaves[prefix],
            words_saved[prefix],
            terminal_digest,
        )

    return sorted(
        build_row(prefix, chat_ids) for prefix, chat_ids in ids_by_prefix.items()
    )
