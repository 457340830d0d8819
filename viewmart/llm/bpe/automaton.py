"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
with a self-loop for every byte. Each merge (u, v) adds an arc uv parallel to every path u, v, and
redirects the u arcs to a copy of their old target that has no v arc. Every word then matches
exactly one path, and the arcs on that path are its tokens.

All arcs for a token share one target state, so a transition needs only one bit: whether the arc
exists. A copied state differs from its original in only a few bits, so the transition bitmap is
split into pages and the unchanged pages are shared.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from viewmart.llm.arrays import flag_changes, concat_ranges
from viewmart.llm.texts import Texts

_PAGE_SHIFT = 10
_PAGE_BITS = 1 << _PAGE_SHIFT
# Number of byte positions whose candidate arcs are looked up in one batch.
_POSITIONS_PER_BATCH = 1 << 15


class Automaton(NamedTuple):
    """DFA lookup tables. State 0 is the start; arc ids index the labels from ``compile_merges``."""

    targets: np.ndarray  # arc -> target state
    rows: np.ndarray  # (state, high bits of arc) -> page
    pages: (
        np.ndarray
    )  # (page, low bits of arc) -> bit that is set if the arc is missing
    lengths: np.ndarray  # arc -> label length in bytes
    trie: np.ndarray  # (node, nibble) -> child node, or 0 if there is none
    spelled: np.ndarray  # node -> arc whose label ends at this node, or -1

    def has_arc(self, states: np.ndarray, arcs: np.ndarray) -> np.ndarray:
        page_ids = self.rows[states, arcs >> _PAGE_SHIFT]
        return (
            self.pages[page_ids, (arcs & (_PAGE_BITS - 1)) >> 3] >> (arcs & 7) & 1 == 0
        )

    def paths(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the arcs on each word's path as a flat array, with per-word offsets into it.

        Each prefix matches exactly one path. A forward pass, vectorized across words, records the
        incoming arc at each position. Backtracking from the end of a word then recovers its path.
        """
        num_bytes = len(words.data)
        depths = concat_ranges(0, words.lengths)
        limits = np.repeat(words.offsets[1:], words.lengths)
        depth_order = np.argsort(depths, kind="stable")
        incoming_arcs = np.zeros(num_bytes + 1, np.int32)
        for batch_start in range(0, num_bytes, _POSITIONS_PER_BATCH):
            positions = depth_order[batch_start : batch_start + _POSITIONS_PER_BATCH]
            starts, arcs = self._labels_at(words.data, positions, limits[positions])
            depth_offsets = np.flatnonzero(flag_changes(depths[starts])).tolist()
            for depth_slice in map(
                slice, depth_offsets, [*depth_offsets[1:], len(starts)]
            ):
                arc_starts = starts[depth_slice]
                candidates = arcs[depth_slice]
                states = (
                    self.targets[incoming_arcs[arc_starts]]
                    if depths[arc_starts[0]]
                    else 0
                )
                is_valid = self.has_arc(states, candidates)
                incoming_arcs[(arc_starts + self.lengths[candidates])[is_valid]] = (
                    candidates[is_valid]
                )

        on_path = np.zeros(num_bytes + 1, bool)
        word_starts = words.offsets[:-1]
        ends = words.offsets[1:]
        while (active := ends > word_starts).any():
            word_starts = word_starts[active]
            ends = ends[active]
            on_path[ends] = True
            ends = ends - self.lengths[incoming_arcs[ends]]
        token_ends = np.flatnonzero(on_path)
        return incoming_arcs[token_ends], np.searchsorted(
            token_ends, words.offsets, side="right"
        )

    def _labels_at(
        self, data: np.ndarray, positions: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and arc of every label match starting at ``positions``, in input order."""
        active = np.arange(len(positions))
        nodes = 0
        cursors = positions
        match_indices, arcs = [], []
        while len(active):
            byte_values = data[cursors]
            mid_nodes = self.trie[nodes, byte_values >> 4]
            nodes = self.trie[mid_nodes, byte_values & 15] * (mid_nodes > 0)
            node_arcs = self.spelled[nodes]
            match_indices.append(active[node_arcs >= 0])
            arcs.append(node_arcs[node_arcs >= 0])
            remaining = np.flatnonzero((nodes > 0) & (cursors + 1 < limits[active]))
            active = active[remaining]
            nodes = nodes[remaining]
            cursors = cursors[remaining] + 1
        match_indices = np.concatenate(match_indices)
        order = np.argsort(match_indices.astype(np.uint16), kind="stable")
        return positions[match_indices[order]], np.concatenate(arcs)[order]


def compile_merges(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[Automaton, list[bytes]]:
    """Compile merges, given in priority order, into an automaton and its list of arc labels."""
    labels, subtree_ranges, range_ends = _number_arcs(merges)
    targets = dict.fromkeys(labels, 0)
    page_table = np.zeros((len(merges) + 1, len(labels) // _PAGE_BITS + 1), np.int32)
    pages, page_ids, unreachable = [0], {0: 0}, set()
    for state, (left, right) in enumerate(merges, start=1):
        start = subtree_ranges[right][0]
        end = range_ends[state - 1]
        is_arc_missing = (
            pages[page_table[targets[left], start // _PAGE_BITS]] >> start % _PAGE_BITS
            & 1
        )
        if is_arc_missing or left in unreachable or right in unreachable:
            unreachable.add(left + right)
            continue
        targets[left + right] = targets[right]
        page_table[state] = page_table[targets[left]]
        targets[left] = state
        removed_mask = (1 << end) - (1 << start)
        for page_index in range(start // _PAGE_BITS, (end - 1) // _PAGE_BITS + 1):
            page_mask = removed_mask >> page_index * _PAGE_BITS & (1 << _PAGE_BITS) - 1
            page = pages[page_table[state, page_index]] | page_mask
            if page_ids.setdefault(page, len(pages)) == len(pages):
                pages.append(page)
            page_table[state, page_index] = page_ids[page]

    packed = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in pages)
    automaton = Automaton(
        np.array([targets[label] for label in labels], np.int32),
        page_table,
        np.frombuffer(packed, np.uint8).reshape(len(pages), -1),
        np.array([len(label) for label in labels], np.int32),
        *_build_label_trie(
            {label: arc for arc, label in enumerate(labels) if label not in unreachable}
        ),
    )
    return automaton, labels


def _number_arcs(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[list[bytes], dict[bytes, tuple[int, int]], list[int]]:
    """Number the tokens so that each merge removes one contiguous range of arcs from its state.

    A state with no v arc never gains the tokens that later merges build by appending to v. Tokens
    are therefore numbered in preorder, with the most recently merged child first. Returns the
    labels in that order, each label's subtree range, and the end of the range each merge removes.
    """
    single_bytes = [bytes([value]) for value in range(256)]
    known_tokens = set(single_bytes)
    children = defaultdict(list)
    latest_children = []
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"merge {left!r} {right!r} must join two known tokens into a new one"
            )
        latest_children.append(children[right][-1] if children[right] else None)
        known_tokens.add(left + right)
        children[left].append(left + right)

    labels, subtree_ranges = [], {}

    def visit(label: bytes) -> None:
        start = len(labels)
        labels.append(label)
        for child in reversed(children[label]):
            visit(child)
        subtree_ranges[label] = start, len(labels)

    for label in single_bytes:
        visit(label)
    range_ends = [
        subtree_ranges[latest_child][0] if latest_child else subtree_ranges[right][1]
        for (_, right), latest_child in zip(merges, latest_children)
    ]
    return labels, subtree_ranges, range_ends


def _build_label_trie(arc_by_label: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a nibble trie of the labels, which uses a tenth of the memory of a byte trie."""
    nodes = {"": 0}
    for label in arc_by_label:
        prefix = label.hex()
        while prefix not in nodes:
            nodes[prefix] = len(nodes)
            prefix = prefix[:-1]
    prefixes = list(nodes)[1:]
    parents = [nodes[prefix[:-1]] for prefix in prefixes]
    trie = np.zeros((len(nodes), 16), np.int32)
    trie[parents, [int(prefix[-1], 16) for prefix in prefixes]] = np.arange(
        1, len(nodes)
    )
    node_arcs = np.full(len(nodes), -1, np.int32)
    node_arcs[[nodes[label.hex()] for label in arc_by_label]] = list(
        arc_by_label.values()
    )
    return trie, node_arcs
