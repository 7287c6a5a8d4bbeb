"""Brute-force reference implementations of computations that are hard to express in SQL."""

from collections.abc import Iterable


def merge_overlapping_groups(groups: Iterable[Iterable]) -> list[set]:
    """Merge overlapping groups into disjoint sets (connected components)."""
    group_by_member: dict[object, set] = {}
    for group in map(set, groups):
        merged = group.union(*(group_by_member.get(member, ()) for member in group))
        group_by_member |= dict.fromkeys(merged, merged)
    return list({id(group): group for group in group_by_member.values()}.values())


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]
