"""Compile byte-pair encoding (BPE) merges into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE can produce (Berglund, Martens and van der Merwe,
2024). It starts as one state that accepts all symbols. Each merge (u, v) then adds a transition uv
alongside every path u, v, and a copy of the state after u without its transition on v. Each word has
exactly one accepted path, so encoding needs only table lookups, with no ranks or merging.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spinney.llm.arrays import sizes_to_offsets

# Transition table rows are split into pages of this size, and identical pages are deduplicated.
_PAGE_BYTES = 64


@dataclass(frozen=True)
class _TokenTrie:
    """A trie of token symbol sequences. A node's children are contiguous and indexed by bitmask popcount."""

    masks: np.ndarray
    first_child: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(
        cls, token_symbols: dict[int, tuple[int, ...]], n_symbols: int
    ) -> _TokenTrie:
        prefixes = {
            sequence[:end]
            for sequence in token_symbols.values()
            for end in range(len(sequence) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        parents, symbols = np.array(
            [(nodes[prefix[:-1]], prefix[-1]) for prefix in nodes if prefix]
        ).T
        masks = np.zeros((len(nodes), n_symbols // 64 + 1), np.uint64)
        np.bitwise_or.at(
            masks,
            (parents, symbols >> 6),
            np.uint64(1) << (symbols & 63).astype(np.uint64),
        )
        tokens = np.full(len(nodes), -1, np.int32)
        tokens[[nodes[sequence] for sequence in token_symbols.values()]] = list(
            token_symbols
        )
        return cls(
            masks,
            sizes_to_offsets(np.bitwise_count(masks).ravel()).astype(np.int32) + 1,
            tokens,
        )

    def longest(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. The last symbol must be a sentinel used by no token."""
        columns = symbols >> 6
        bits = np.uint64(1) << (symbols & 63).astype(np.uint64)
        matches = np.full(len(symbols), -1, np.int32)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int32)
        depth = 0
        while len(starts):
            mask_indices = nodes * self.masks.shape[1] + columns[depth:].take(starts)
            bit = bits[depth:].take(starts)
            masks = self.masks.take(mask_indices)
            active = np.flatnonzero(masks & bit != 0)
            nodes = (
                self.first_child.take(mask_indices[active])
                + np.bitwise_count(masks & (bit - 1))[active]
            )
            starts = starts[active]
            depth = depth + 1
            tokens = self.tokens.take(nodes)
            terminal = np.flatnonzero(tokens >= 0)
            matches[starts[terminal]] = tokens[terminal]
        return matches


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE DFA. Every transition on a token leads to ``target[token]``, so a state is defined by the tokens it rejects."""

    n_symbols: int
    target: np.ndarray
    column: np.ndarray
    page_of: np.ndarray
    pages: np.ndarray
    spellings: _TokenTrie
    lengths: np.ndarray
    shorter: np.ndarray

    @classmethod
    def compile(
        cls, n_symbols: int, merges: Sequence[tuple[int, int]]
    ) -> TokenAutomaton:
        """Build the DFA. Ids below ``n_symbols`` are single symbols; merge i joins two earlier tokens into n_symbols + i."""
        column, reject_counts = _build_table_layout(n_symbols, merges)
        token_symbols = {symbol: (symbol,) for symbol in range(n_symbols)}
        reject_masks = [0] * n_symbols
        for token, ((left, right), n_rejected) in enumerate(
            zip(merges, reject_counts), n_symbols
        ):
            if (
                left in token_symbols
                and right in token_symbols
                and not reject_masks[left] >> column[right] & 1
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
            reject_masks.append(reject_masks[right])
            reject_masks[left] |= ((1 << n_rejected) - 1) << column[right]

        states = {0: 0}
        target = np.array(
            [states.setdefault(row, len(states)) for row in reject_masks], np.int32
        )
        page_table = np.empty(
            (len(states), len(column) // (8 * _PAGE_BYTES) + 1), np.int32
        )
        pages = {}
        for row, state in states.items():
            row_pages = np.frombuffer(
                row.to_bytes(page_table.shape[1] * _PAGE_BYTES, "little"),
                f"V{_PAGE_BYTES}",
            )
            page_table[state] = [
                pages.setdefault(page, len(pages)) for page in row_pages.tolist()
            ]

        token_ids = {sequence: token for token, sequence in token_symbols.items()}
        lengths = np.zeros(len(column), np.int32)
        prefix_tokens = np.full(len(column), -1, np.int32)
        for sequence, token in token_ids.items():
            prefixes = (sequence[:end] for end in range(len(sequence) - 1, 0, -1))
            lengths[token] = len(sequence)
            prefix_tokens[token] = next(
                (token_ids[prefix] for prefix in prefixes if prefix in token_ids), -1
            )
        table = np.frombuffer(b"".join(pages), np.uint8)
        trie = _TokenTrie.of(token_symbols, n_symbols)
        return cls(
            n_symbols,
            target,
            np.array(column, np.int32),
            page_table,
            table,
            trie,
            lengths,
            prefix_tokens,
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition on the corresponding token."""
        columns = self.column.take(tokens)
        pages = self.page_of.take(
            states * self.page_of.shape[1] + columns // (8 * _PAGE_BYTES)
        )
        return (
            self.pages.take(pages * _PAGE_BYTES + (columns >> 3 & _PAGE_BYTES - 1))
            >> (columns & 7)
            & 1
            == 0
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the concatenated symbols of non-empty words, returning tokens and per-word offsets.

        Each word takes the longest token its state accepts and backtracks at dead ends. Only one
        path leads to any position in a word, so no position is entered twice.
        """
        starts = offsets + np.arange(len(offsets))
        longest = self.spellings.longest(
            np.insert(symbols, offsets[1:], self.n_symbols)
        )
        incoming_token = np.full(len(longest), -1, np.int32)
        state_at = np.zeros(len(longest), np.int32)
        positions = starts[:-1]
        tokens = longest[starts[:-1]]
        while len(positions):
            is_accepted = self.has_arc(state_at[positions], tokens)
            accepted = np.flatnonzero(is_accepted)
            rejected = np.flatnonzero(~is_accepted)
            accepted_tokens = tokens[accepted]
            next_positions = positions[accepted] + self.lengths.take(accepted_tokens)
            incoming_token[next_positions], state_at[next_positions] = (
                accepted_tokens,
                self.target.take(accepted_tokens),
            )
            next_positions = next_positions[longest[next_positions] >= 0]

            retry_positions = positions[rejected]
            retry_tokens = self.shorter.take(tokens[rejected])
            while len(exhausted := np.flatnonzero(retry_tokens < 0)):
                prev_tokens = incoming_token[retry_positions[exhausted]]
                incoming_token[retry_positions[exhausted]] = -1
                retry_positions[exhausted] -= self.lengths[prev_tokens]
                retry_tokens[exhausted] = self.shorter[prev_tokens]
            positions = np.concatenate([next_positions, retry_positions])
            tokens = np.concatenate([longest[next_positions], retry_tokens])
        ends = np.flatnonzero(incoming_token >= 0)
        return incoming_token[ends], np.searchsorted(ends, starts)


def _build_table_layout(
    n_symbols: int, merges: Sequence[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's table column and, per merge (u, v), the number of rejected columns starting at v's.

    A state with no transition on v also rejects later tokens that extend v to the right. Those are placed
    directly after v, newest first, so each merge rejects one contiguous range of columns.
    """
    column = [0] * (n_symbols + len(merges))
    subtree_sizes = [1] * (n_symbols + len(merges))
    reject_counts = []
    for token, (left, right) in reversed(list(enumerate(merges, n_symbols))):
        column[token] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[token]
        reject_counts.append(subtree_sizes[right])
    column[:n_symbols] = sizes_to_offsets(np.array(subtree_sizes[:n_symbols]))[
        :-1
    ].tolist()
    for token, (left, _) in enumerate(merges, n_symbols):
        column[token] += column[left]
    return column, reject_counts[::-1]
