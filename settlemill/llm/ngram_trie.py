"""Store one shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, "Efficient Data Structures for
Massive N-Gram Datasets", 2017).

Level k lists the shard's (k + 1)-grams in sorted order, so a context's successors form a contiguous range in the next
level and the range pointers are monotonic. A successor is stored as its word id plus the last value before its range,
which makes each level monotonic too. Looking up a word in a context is a successor search for that offset value.

Each n-gram has two one-byte codes: its discounted probability and its backoff weight as a context. Word ids start
at 1; 0 denotes an out-of-vocabulary word or padding past the end of a text.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from settlemill.llm.arrays import run_start_mask, sizes_to_offsets, argsort_rows
from settlemill.llm.elias_fano import EliasFano, Unpacked, encode_sorted

CERTAIN, IMPOSSIBLE = 0, 255
_LOOKUP_BATCH_SIZE = 1 << 14
_MAX_UNPACKED_PER_LOOKUP = 8


def quantise(probabilities: np.ndarray, log10_range: float) -> np.ndarray:
    """Quantize probabilities down to ``10 ** -log10_range`` to one byte. Steps are finest near 1, where most weights lie."""
    return np.rint(
        (IMPOSSIBLE - 1)
        * np.sqrt(np.clip(-np.log10(probabilities) / log10_range, 0, 1))
    ).astype(np.uint8)


def codebook(log10_range: float) -> np.ndarray:
    """Return the lookup table from one-byte code to probability."""
    return np.append(10 ** (-log10_range * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0)


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted row order, and the dense rank of every input row."""
    sort_order = argsort_rows(columns)
    is_run_start = run_start_mask(*(values.take(sort_order) for values in columns))
    return sort_order.take(np.flatnonzero(is_run_start)), dense_ranks(
        sort_order, is_run_start
    )


def dense_ranks(sort_order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank, given the sort permutation and the run starts of the sorted rows."""
    ranks = np.empty(len(sort_order), np.int32)
    ranks[sort_order] = np.cumsum(is_run_start, dtype=np.int32)
    return np.subtract(ranks, 1, dtype=np.int64)


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float | None,
    log10_range: float,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Build the trie. Return its arrays, its first words, and the count discounted from each first word's bigrams.

    ``ngrams`` holds the columns of sorted, distinct rows. Rows with the same first two words must be in the same
    shard. A first word may span shards, so ``first_word_counts`` gives the global count of each row's first word.
    """
    arrays = {}
    parents = np.zeros(len(counts), np.int64)
    parent_count = 1
    for level, words in enumerate(ngrams):
        is_new_node = (words > 0) & run_start_mask(parents, words)
        node_starts = np.flatnonzero(is_new_node)
        nodes = np.cumsum(is_new_node) - 1
        node_parents = parents[node_starts]
        successor_counts = np.bincount(node_parents, minlength=parent_count)
        deltas = words[node_starts]
        deltas[1:] -= deltas[:-1] * (node_parents[1:] == node_parents[:-1])
        arrays |= encode_sorted(f"words{level}", sizes_to_offsets(deltas))
        arrays |= encode_sorted(f"pointers{level}", sizes_to_offsets(successor_counts))
        if level == 0:
            first_words = words[node_starts]
            totals = first_word_counts[node_starts]
        else:
            node_counts = np.diff(
                sizes_to_offsets(counts * (words > 0)).take(
                    np.append(node_starts, len(words))
                )
            )
            level_discount = (
                _estimate_discount(node_counts) if discount is None else discount
            )
            if level == 1:
                discounted_mass = level_discount * successor_counts
            else:
                totals = np.bincount(node_parents, node_counts, parent_count)
                weights = np.divide(
                    level_discount * successor_counts,
                    totals,
                    out=np.ones(parent_count),
                    where=totals > 0,
                )
                arrays[f"weights{level - 1}"] = quantise(weights, log10_range)
            arrays[f"probabilities{level}"] = quantise(
                (node_counts - level_discount) / totals[node_parents], log10_range
            )
        parents, parent_count = nodes, len(node_starts)
    return arrays, first_words, discounted_mass


def lookup_ngrams(
    arrays: Mapping[str, np.ndarray], ngrams: Sequence[np.ndarray]
) -> dict[str, np.ndarray]:
    """Look up the quantized codes for every prefix of each n-gram, keyed by ``code_names``.

    A missing n-gram has probability 0 and backoff weight 1. Adjacent n-grams with a common prefix share a traversal,
    so sorted input is fastest. A sequence is fully decoded only if it is small relative to the number of lookups,
    so memory scales with that number rather than with the size of the trie.
    """
    count, order = len(ngrams[0]), len(ngrams)
    codes = {
        name: np.full(count, CERTAIN if "weights" in name else IMPOSSIBLE, np.uint8)
        for name in code_names(order)
    }

    def load_sequence(name: str) -> EliasFano | Unpacked:
        encoded = EliasFano(name, arrays)
        return (
            encoded.unpacked()
            if len(encoded) <= _MAX_UNPACKED_PER_LOOKUP * count
            else encoded
        )

    levels = [
        (load_sequence(f"pointers{level}"), load_sequence(f"words{level}"))
        for level in range(order)
    ]
    for start in range(0, count, _LOOKUP_BATCH_SIZE):
        rows = np.arange(start, min(start + _LOOKUP_BATCH_SIZE, count))
        nodes = np.zeros(len(rows), np.int64)
        for level, (pointers, words) in enumerate(levels):
            nodes = _find_successors(pointers, words, nodes, ngrams[level][rows])
            matched = np.flatnonzero(nodes >= 0)
            rows, nodes = rows[matched], nodes[matched]
            for name in {f"probabilities{level}", f"weights{level}"} & codes.keys():
                codes[name][rows] = arrays[name][nodes]
    return codes


def code_names(order: int) -> list[str]:
    """Return the names of the probability and backoff weight arrays. Unigram values are stored with the vocabulary."""
    return [
        *(f"probabilities{k}" for k in range(1, order)),
        *(f"weights{k}" for k in range(1, order - 1)),
    ]


def _find_successors(
    pointers: EliasFano | Unpacked,
    words: EliasFano | Unpacked,
    contexts: np.ndarray,
    word_ids: np.ndarray,
) -> np.ndarray:
    """Return the node index of each word among its context's successors, or -1 if not found."""
    is_run_start = run_start_mask(contexts, word_ids)
    if 2 * np.count_nonzero(is_run_start) < len(is_run_start):
        run_starts = np.flatnonzero(is_run_start)
        nodes = _find_successors(
            pointers, words, contexts[run_starts], word_ids[run_starts]
        )
        return np.repeat(nodes, np.diff(run_starts, append=len(is_run_start)))
    begin = pointers.at(contexts)
    end = pointers.at(contexts + 1)
    positions, found = words.successor(words.at(begin) + word_ids)
    return positions * (found & (begin < positions) & (positions <= end)) - 1


def _estimate_discount(counts: np.ndarray) -> float:
    """Return the leave-one-out discount (Ney, Essen and Kneser, 1994), smoothed toward 0.75 for small samples."""
    n1 = np.count_nonzero(counts == 1) + 6
    n2 = np.count_nonzero(counts == 2) + 1
    return min(max(round(n1 / (n1 + 2 * n2), 2), 0.1), 0.99)
