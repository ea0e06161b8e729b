"""Union-find over the rows of a single task, so that the task emits at most one edge per row."""

import numpy as np


def union_groups(group_ids: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the groups of ``row`` and ``neighbours`` in place, using the minimum row index as id."""
    if (group_ids[neighbours] != group_ids[row]).any():
        merge_mask = np.zeros(len(group_ids), bool)
        merge_mask[group_ids[row]] = merge_mask[group_ids[neighbours]] = True
        group_ids[merge_mask[group_ids]] = merge_mask.argmax()
