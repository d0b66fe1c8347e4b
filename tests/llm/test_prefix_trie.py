from __future__ import annotations

import random

import numpy as np
import pytest

from moodstream.execution import create_local_df
from moodstream.llm import prefix_trie
from moodstream.llm.parentheses import BalancedParentheses
from tests.llm import made_up, plain

SCHEMA = "conv_id long, turn long, role string, text string"


def build_test_trie(spark, rows, conv_ids=(), **kwargs):
    turns_df = made_up.with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA).repartition(3)
    )
    return prefix_trie.build_trie(
        turns_df,
        create_local_df(spark, zip(conv_ids), "conv_id long") if conv_ids else None,
        **kwargs,
    )


def collect_nodes(trie):
    return sorted(map(tuple, trie.with_ending_digests().collect()))


@pytest.mark.parametrize(
    ("n_nodes", "downwards"),
    [(1, 0.5), (8, 0.5), (128, 1.0), (3000, 0.3), (3000, 0.52)],
)
def test_balanced_parentheses_match_stack_based_reference(n_nodes, downwards):
    rng = random.Random(n_nodes)
    bits = [True]
    stack = [0]
    close_positions = {}
    parents = []
    while stack:
        if len(parents) + 1 < n_nodes and (len(stack) == 1 or rng.random() < downwards):
            parents.append(stack[-1])
            stack.append(len(bits))
            bits.append(True)
        else:
            close_positions[stack.pop()] = len(bits)
            bits.append(False)
    tree = BalancedParentheses(np.array(bits))
    open_positions = np.flatnonzero(bits)
    assert tree.find_close(open_positions).tolist() == [
        close_positions[node] for node in open_positions
    ]
    assert tree.enclose(open_positions[1:]).tolist() == parents and tree.rank_open(
        open_positions
    ).tolist() == list(range(n_nodes))
    assert tree.rank_leaf(np.array([len(bits) - 1])) == n_nodes - len(set(parents))


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 200, 25])
def test_nodes_match_reference_for_any_shard_size(spark, shard_turns):
    # Synthetic chats over a small vocabulary. A third are duplicates of one chat, and some have no turns.
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("user", "b c"), ("assistant", "a")]
    chats = {
        7 * i - 100: rng.choices(turn_choices, k=rng.randrange(6)) for i in range(200)
    }
    chats |= {7 * i: [turn_choices[1], turn_choices[0]] for i in range(100)}
    chats |= {
        5000 + i: [("user", f"turn {j}") for j in range(60 + i % 3)] for i in range(9)
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    trie = build_test_trie(spark, rows, list(chats), shard_turns=shard_turns)
    assert collect_nodes(trie) == plain.trie_nodes(chats)
    conv_id_groups = [row.conv_ids for row in trie.endings.collect()]
    assert (
        sorted(sum(conv_id_groups, [])) == sorted(chats)
        and max(map(len, conv_id_groups)) <= shard_turns
    )


def test_handles_edge_case_turns(spark):
    # Synthetic chat turns.
    long_text = "é😀\t" * 200_000
    rows = [
        (1, None, "system", long_text),
        (1, -5, None, None),
        (2, 0, "system", long_text),
        (2, 1, "", ""),
    ]
    rows += [
        (3, 0, "user", "Hi"),
        (3, 0, "user", "Hi"),
        (4, 0, "us", "erHi"),
        (None, 0, "user", "Hi"),
    ]
    shared_turns = [("system", long_text), ("", "")]
    chats = {
        1: shared_turns,
        2: shared_turns,
        3: [("user", "Hi")] * 2,
        4: [("us", "erHi")],
    }
    assert collect_nodes(build_test_trie(spark, rows)) == plain.trie_nodes(chats)


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "one"),
        (1, 0, "user", "two"),
        (2, 5, "user", "two"),
        (2, 5, "user", "one"),
    ]
    assert collect_nodes(build_test_trie(spark, rows)) == plain.trie_nodes(
        dict.fromkeys((1, 2), [("user", "one"), ("user", "two")])
    )


@pytest.mark.parametrize("ids", [(), (10, 9)])
def test_empty_input_returns_at_most_root_node(spark, ids):
    assert collect_nodes(
        build_test_trie(spark, [], ids, shard_turns=1)
    ) == plain.trie_nodes(dict.fromkeys(ids, []))
