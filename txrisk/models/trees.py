"""The registry's representation of a boosted-tree model, with batch inference."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.schema import FEATURES

LEAF = -1
# A tree is an array of this dtype. Node 0 is the root, and children always follow their parent.
NODE_DTYPE = np.dtype(
    [
        ("feature", np.int8),
        ("split_value", np.float64),
        ("yes_node", np.int32),
        ("no_node", np.int32),
        ("missing_node", np.int32),
        ("leaf_value", np.float64),
    ]
)
CHILD_FIELDS = ("yes_node", "no_node", "missing_node")
NODE_STRUCT = pa.struct(
    {
        **dict.fromkeys(("tree_no", "node_no", *CHILD_FIELDS), pa.int32()),
        **dict.fromkeys(("split_value", "leaf_value"), pa.float64()),
        "feature": pa.string(),
    }
)


def make_empty_leaves(count: int) -> np.ndarray:
    """Create ``count`` leaf nodes with their values initialized to zero."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["feature"] = LEAF
    return nodes


class BitsetRouter:
    """Routes one batch of rows through any number of trees.

    Row sets are stored as integer bitsets with one bit per row, so a split costs a few bitwise
    operations for the whole batch. Comparisons are cached and reused across trees.
    """

    def __init__(self, values: np.ndarray):
        self._values = values
        self._size = values.shape[1]
        self._missing = [_to_bitset(np.isnan(column)) for column in values]
        self._below: dict[tuple[int, float], int] = {}

    def leaves(self, tree: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        node_rows = [(1 << self._size) - 1] + [0] * (len(tree) - 1)
        # Bit plane i is the bitset of rows whose leaf index has bit i set.
        bit_planes = [0] * (len(tree) - 1).bit_length()
        for node_no, (feature, threshold, yes, no, missing, _) in enumerate(
            tree.tolist()
        ):
            rows = node_rows[node_no]
            if not rows:
                continue
            if feature == LEAF:
                for bit in range(node_no.bit_length()):
                    if node_no >> bit & 1:
                        bit_planes[bit] |= rows
                continue
            if (feature, threshold) not in self._below:
                self._below[feature, threshold] = _to_bitset(
                    self._values[feature] < threshold
                )
            yes_rows = rows & self._below[feature, threshold]
            missing_rows = rows & self._missing[feature]
            node_rows[yes] |= yes_rows
            node_rows[no] |= rows ^ yes_rows ^ missing_rows
            node_rows[missing] |= missing_rows
        leaf_indices = np.zeros(self._size, np.min_scalar_type(len(tree)))
        for rows in reversed(bit_planes):
            packed = np.frombuffer(
                rows.to_bytes(self._size // 8 + 1, "little"), np.uint8
            )
            leaf_indices += leaf_indices + np.unpackbits(
                packed, count=self._size, bitorder="little"
            )
        return leaf_indices


def _to_bitset(mask: np.ndarray) -> int:
    return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble whose margin is ``base_margin`` plus one leaf value from each tree.

    Missing values go to ``missing_node``, values strictly below the split threshold to
    ``yes_node``, and all others to ``no_node``.
    """

    base_margin: float
    trees: Sequence[np.ndarray]

    @classmethod
    def from_nodes(cls, base_margin: float, nodes: Iterable[Mapping]) -> "TreeEnsemble":
        """Build a model from the registry's ``tree_nodes`` entries, given in any order."""
        return cls.from_arrow(base_margin, pa.array(nodes, NODE_STRUCT))

    @classmethod
    def from_arrow(cls, base_margin: float, entries: pa.StructArray) -> "TreeEnsemble":
        """Build a model from an Arrow struct array; the columnar equivalent of ``from_nodes``."""

        def get_field(name: str) -> np.ndarray:
            return entries.field(name).fill_null(0).to_numpy()

        entries = entries.take(np.lexsort([get_field("node_no"), get_field("tree_no")]))
        tree_keys = get_field("tree_no").astype(np.int64) << 32
        root_indices = np.searchsorted(tree_keys, tree_keys)
        nodes = make_empty_leaves(len(entries))
        nodes["feature"] = pc.index_in(
            entries.field("feature"), pa.array(FEATURES)
        ).fill_null(LEAF)
        is_split = nodes["feature"] != LEAF
        if is_split.sum() + entries.field("feature").null_count < len(entries):
            raise ValueError(f"a tree splits on something other than {FEATURES}")
        nodes["split_value"] = get_field("split_value")
        nodes["leaf_value"] = np.where(is_split, 0.0, get_field("leaf_value"))
        for child in CHILD_FIELDS:
            child_indices = np.searchsorted(
                tree_keys + get_field("node_no"), tree_keys + get_field(child)
            )
            nodes[child] = child_indices - root_indices
        return cls(base_margin, np.split(nodes, np.unique(root_indices))[1:])

    def nodes(self) -> Iterator[dict]:
        """Yield the model's nodes as ``tree_nodes`` entries."""
        for tree_no, tree in enumerate(self.trees):
            for node_no, (feature, threshold, *children, leaf_value) in enumerate(
                tree.tolist()
            ):
                node_key = {"tree_no": tree_no, "node_no": node_no}
                if feature == LEAF:
                    yield {**node_key, "leaf_value": leaf_value}
                else:
                    split = {"feature": FEATURES[feature], "split_value": threshold}
                    yield {**node_key, **split, **dict(zip(CHILD_FIELDS, children))}

    @property
    def n_bytes(self) -> int:
        """The model's in-memory size in bytes."""
        return sum(tree.nbytes for tree in self.trees)

    def split_counts(self) -> dict[str, int]:
        """Count the splits per feature, omitting unused features."""
        counts = Counter(
            feature for tree in self.trees for feature in tree["feature"].tolist()
        )
        return {
            FEATURES[feature]: count
            for feature, count in counts.items()
            if feature != LEAF
        }

    def margin(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of fraud for an (n_features, n_rows) array, with NaN for missing."""
        return self.staged_margins(values, [len(self.trees)])[0]

    def staged_margins(
        self, values: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Return the margins at each of the ascending ``tree_counts``, traversing each tree once."""
        router = BitsetRouter(values)
        margin = np.full(values.shape[1], float(self.base_margin))
        stages = []
        for start, stop in zip([0, *tree_counts], tree_counts):
            for tree in self.trees[start:stop]:
                margin += tree["leaf_value"].take(router.leaves(tree))
            stages.append(margin.copy())
        return np.array(stages)
