"""In-memory reference implementation used to verify the stored Merkle trees."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(
    level: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    positions, proofs = range(len(level)), [[] for _ in level]
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        for position, proof in zip(positions, proofs):
            group, offset = groups[position // arity], position % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        level, positions = [sha256_hex(*group) for group in groups], [
            position // arity for position in positions
        ]
    return level[0], proofs


def reference_merkle_proofs(rows: Sequence[dict], arity: int = 2) -> list[tuple]:
    """Return each row's id, leaf hash, language subtree root, root hash and inclusion proof."""
    subtrees = []
    for lang in sorted(
        {row["lang"] for row in rows}, key=lambda name: (name is not None, name)
    ):
        lang_leaves = [
            (row["doc_id"], reference_leaf_hash(row))
            for row in rows
            if row["lang"] == lang
        ]
        lang_leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        subtrees.append(
            (
                lang_leaves,
                *reference_merkle_tree([leaf for _, leaf in lang_leaves], arity),
            )
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], arity
    )
    return [
        (*leaf, subroot, root, proof + subroot_proof)
        for (leaves, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for leaf, proof in zip(leaves, proofs)
    ]
