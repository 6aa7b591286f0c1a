"""Merkle tree tiles: subtrees of a few levels that fit in one task, with cached SHA-256 midstates.

A parent's digest is the SHA-256 of its children's concatenated digests, as lowercase hex. The hash state is cached
before each child is added. Recomputing the digest with a different value in a slot resumes from that slot's midstate,
so the left siblings are never rehashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

DIGEST_CHARS = 64


class ParentNode:
    """An internal node: its concatenated child digests (``run``), its ``digest`` and the midstate before each slot."""

    def __init__(self, run: bytes) -> None:
        self.run, self.states, self.siblings = run, [], []
        state = hashlib.sha256()
        for start in range(0, len(run), DIGEST_CHARS):
            end = start + DIGEST_CHARS
            self.states.append(state.copy())
            self.siblings.append((run[:start], run[end:]))
            state.update(run[start:end])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return the digest this node would have with ``replacement`` as the child at ``slot``."""
        state = self.states[slot].copy()
        state.update(replacement)
        state.update(self.siblings[slot][1])
        return state.hexdigest().encode()


# A node's ancestors from the bottom up, each paired with the slot of the child on the path.
Path = Sequence[tuple[ParentNode, int]]


class Tile:
    """A subtree of height ``levels`` over consecutive ``nodes``. ``above`` is the path from its top to the root."""

    def __init__(
        self, nodes: bytes, fan_out: int, levels: int, above: Path = ()
    ) -> None:
        self.nodes = nodes
        self.fan_out = fan_out
        self.above = above
        self.parents = []
        run_length = fan_out * DIGEST_CHARS
        for _ in range(levels):
            self.parents.append(
                [
                    ParentNode(nodes[start : start + run_length])
                    for start in range(0, len(nodes), run_length)
                ]
            )
            nodes = b"".join(parent.digest for parent in self.parents[-1])
        self.top = nodes

    def __len__(self) -> int:
        return len(self.nodes) // DIGEST_CHARS

    def node(self, index: int) -> bytes:
        """Return the digest at ``index`` in the lowest level."""
        return self.nodes[index * DIGEST_CHARS : (index + 1) * DIGEST_CHARS]

    def path(self, index: int) -> Path:
        """Return the path from the node at ``index`` to the root."""
        steps = []
        for level in self.parents:
            index, slot = divmod(index, self.fan_out)
            steps.append((level[index], slot))
        return [*steps, *self.above]


def fold(path: Path, digest: bytes) -> bytes:
    """Compute the root by hashing ``digest`` up along ``path``."""
    for parent, slot in path:
        digest = parent.fold(slot, digest)
    return digest
