"""Align two sequences of lines using patience diff."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import NamedTuple

Lines = Sequence[Hashable]


class MatchingBlock(NamedTuple):
    """A run of `length` matching lines, at `start` in the later sequence and `source_start` in the earlier one."""

    start: int
    source_start: int
    length: int


def find_matching_blocks(earlier: Lines, later: Lines) -> list[MatchingBlock]:
    """Extend the line matches from `align` into maximal blocks of matching lines.

    Alignment preserves order on both sides, so it misses moved or repeated passages. To cover these, each shared
    line left unmatched is paired with its first occurrence in `earlier`.
    """
    first_positions = {line: pos for pos, line in reversed(list(enumerate(earlier)))}
    fallback_matches = [
        (pos, first_positions[line])
        for pos, line in enumerate(later)
        if line in first_positions
    ]
    blocks, covered = [], [False] * len(later)
    for pos, source_pos in [*align(earlier, later), *fallback_matches]:
        if covered[pos]:
            continue
        n_before = _match_length(
            earlier, later, range(source_pos - 1, -1, -1), range(pos - 1, -1, -1)
        )
        length = n_before + _match_length(
            earlier, later, range(source_pos, len(earlier)), range(pos, len(later))
        )
        blocks.append(MatchingBlock(pos - n_before, source_pos - n_before, length))
        covered[pos - n_before : pos - n_before + length] = [True] * length
    return sorted(blocks)


def align(earlier: Lines, later: Lines) -> list[tuple[int, int]]:
    """Return matching lines as (`later` index, `earlier` index) pairs, increasing in both indices.

    The common prefix and suffix are matched first. Between them, lines that occur exactly once on each side are
    anchors, and their longest increasing subsequence is matched. The remaining gaps are aligned the same way.
    """
    matches = []
    gaps = [(range(len(earlier)), range(len(later)))]
    while gaps:
        old_range, new_range = gaps.pop()
        for _ in range(2):
            n_matched = _match_length(earlier, later, old_range, new_range)
            matches += zip(new_range[:n_matched], old_range[:n_matched], strict=True)
            old_range = old_range[n_matched:][::-1]
            new_range = new_range[n_matched:][::-1]
        if not old_range or not new_range:
            continue
        old_unique, new_unique = _unique_line_positions(
            earlier, old_range
        ), _unique_line_positions(later, new_range)
        anchors = _longest_increasing_subsequence(
            [
                (pos, old_unique[line])
                for line, pos in new_unique.items()
                if line in old_unique
            ]
        )
        if not anchors:
            continue
        matches += anchors
        old_start, new_start = old_range[0], new_range[0]
        for pos, source_pos in [*anchors, (new_range[-1] + 1, old_range[-1] + 1)]:
            gaps.append((range(old_start, source_pos), range(new_start, pos)))
            old_start, new_start = source_pos + 1, pos + 1
    return sorted(matches)


def _match_length(
    earlier: Lines, later: Lines, old_range: range, new_range: range
) -> int:
    """Count consecutive matching lines from the start of both index ranges."""
    index_pairs = enumerate(zip(old_range, new_range, strict=False))
    return next(
        (offset for offset, (i, j) in index_pairs if earlier[i] != later[j]),
        min(len(old_range), len(new_range)),
    )


def _unique_line_positions(lines: Lines, positions: range) -> dict[Hashable, int]:
    seen = {}
    for pos in positions:
        seen[lines[pos]] = None if lines[pos] in seen else pos
    return {line: pos for line, pos in seen.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of `pairs` that is increasing in the second element, using patience sorting."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], nodes[pile : pile + 1] = [pair[1]], [
            (pair, nodes[pile - 1] if pile else None)
        ]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
