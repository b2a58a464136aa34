"""Naive reference implementations of some operators, written directly from their definitions."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.llm.corpus import split_words


def simhash(text: str | None, width: int) -> int:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components[T](
    rows: Sequence[tuple[int, T]], has_edge: Callable[[T, T], bool]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {row_id: {row_id} for row_id, _ in rows}
    for (a, left), (b, right) in combinations(rows, 2):
        if components[a] is not components[b] and has_edge(left, right):
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {row_id: min(component) for row_id, component in components.items()}


def posterior_rates(
    outcomes: Sequence[tuple[tuple, bool]],
) -> dict[tuple, tuple[float, float]]:
    """Return each group's posterior failure rate and its lower bound, keyed by hierarchy path."""
    num_levels = len(outcomes[0][0])
    trials = Counter(
        path[:depth] for path, _ in outcomes for depth in range(num_levels + 1)
    )
    failures = Counter(
        path[:d] for path, failed in outcomes if failed for d in range(num_levels + 1)
    )
    prior = {
        path: (failures[()] + 0.5) / (trials[()] + 1)
        for path in trials
        if len(path) == 1
    }
    for depth in range(1, num_levels + 1):
        overdispersion = degrees_of_freedom = 0
        for path, rate in prior.items():
            if (count := trials[path]) > 1:
                overdispersion += (failures[path] - count * rate) ** 2 / (
                    count * rate * (1 - rate)
                ) - 1
                degrees_of_freedom += count - 1
        prior_strength = (
            min(max(degrees_of_freedom / overdispersion - 1, 2), 200)
            if overdispersion > 0
            else 200
        )
        if depth < num_levels:
            prior = {
                path: (
                    failures[path[:-1]]
                    - failures[path]
                    + prior_strength * prior[path[:-1]]
                )
                / (trials[path[:-1]] - trials[path] + prior_strength)
                for path in trials
                if len(path) == depth + 1
            }
    posteriors, z = {}, 1.645
    for path, prior_mean in prior.items():
        count = trials[path] + prior_strength
        rate = (failures[path] + prior_strength * prior_mean) / count
        margin = z * math.sqrt(z * z + 4 * count * rate * (1 - rate))
        posteriors[path] = rate, (2 * count * rate + z * z - margin) / (
            2 * (count + z * z)
        )
    return posteriors


def trie_nodes(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Return one tuple per node of the conversation prefix trie.

    Each holds the node's smallest conversation id, its depth, the parent's smallest conversation
    id, four counts (conversations, children, leaves and words saved by prefix sharing), and the
    ids of the conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    nodes = []
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        words_saved = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            words_saved,
        )
        terminal_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        nodes.append((ids[0], len(node), parent_id, *counts, terminal_ids))
    return nodes


def runs(
    words: Sequence, min_length: int = 12, min_repeats: int = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each periodic run, sorted by start and period."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, min_repeats * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_repeats(
    words: Sequence, periodic_runs: Sequence[tuple[int, int, int]]
) -> list:
    repeated_indices = {
        start + offset
        for start, length, period in periodic_runs
        for offset in range(period, length)
    }
    return [word for i, word in enumerate(words) if i not in repeated_indices]
