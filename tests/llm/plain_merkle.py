"""Pure Python reference implementation of the Merkle manifest."""

import hashlib

from leadloom.llm.merkle import DOCUMENT_COLUMNS


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = [row[name] for name in DOCUMENT_COLUMNS]
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def compute_root_from_proof(leaf: str, slots: list[int], siblings: list[str]) -> str:
    for slot, sibling_hashes in zip(slots, siblings):
        leaf = digest(sibling_hashes[: 64 * slot], leaf, sibling_hashes[64 * slot :])
    return leaf


def _build_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[int, str]]]]:
    """Return the root hash and each input node's proof path of (slot, sibling hashes) per level."""
    paths, indexes = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for path, index in zip(paths, indexes):
            group, slot = groups[index // arity], index % arity
            path.append((slot, "".join(group[:slot] + group[slot + 1 :])))
        nodes, indexes = [digest(*group) for group in groups], [
            index // arity for index in indexes
        ]
    return nodes[0], paths


def build_proofs(rows: list[dict], arity: int = 8) -> list[tuple[dict, dict]]:
    """Pair each row with the proof and verification result expected when it is unmodified."""
    rows = sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, hash_leaf(r))
    )
    languages = sorted(
        {row["lang"] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    shards = [[row for row in rows if row["lang"] == lang] for lang in languages]
    trees = [_build_tree([hash_leaf(row) for row in shard], arity) for shard in shards]
    root, shard_paths = _build_tree([subroot for subroot, _ in trees], arity)
    return [
        (
            row,
            {
                "doc_id": row["doc_id"],
                "leaf": hash_leaf(row),
                "subroot": subroot,
                "root": root,
                "siblings": [sibling_hashes for _, sibling_hashes in path + shard_path],
                "slots": [slot for slot, _ in path + shard_path],
                "folded_root": root,
                "verified": True,
            },
        )
        for shard, (subroot, paths), shard_path in zip(shards, trees, shard_paths)
        for row, path in zip(shard, paths)
    ]
