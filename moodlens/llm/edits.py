"""Edit distance by Myers' bit-parallel method, on Python integers of any width."""

from __future__ import annotations

import numpy as np


class Pattern:
    """A pattern prepared for comparison with many texts."""

    def __init__(self, pattern: str):
        self.length = len(pattern)
        self.all = (1 << self.length) - 1
        self.at: dict[str, int] = {}
        for i, char in enumerate(pattern):
            self.at[char] = self.at.get(char, 0) | 1 << i

    def _last_row(self, text: str, anchored: int):
        """The distance between the pattern and the text so far, after each character.

        ``anchored`` is 1 if the match starts at the text's start and 0 if anywhere.
        """
        full, up, down, score, last = self.all, self.all, 0, self.length, 1 << self.length - 1
        for char in text:
            equal = self.at.get(char, 0) | down
            diagonal = (((equal & up) + up) ^ up) | equal
            right = down | (full & ~(diagonal | up))
            left = up & diagonal
            if right & last:
                score += 1
            elif left & last:
                score -= 1
            yield score
            right = (right << 1 | anchored) & full
            up = (left << 1 & full) | (full & ~(diagonal | right))
            down = right & diagonal

    def distance(self, text: str) -> int:
        """Insertions, deletions and substitutions that turn the pattern into ``text``."""
        if not self.length:
            return len(text)
        score = self.length
        for score in self._last_row(text, 1):
            pass
        return score

    def best_within(self, text: str) -> tuple[int, int]:
        """(distance, end) of the part of ``text`` nearest to the pattern."""
        best = self.length, 0
        if self.length:
            for end, score in enumerate(self._last_row(text, 0), 1):
                if score < best[0]:
                    best = score, end
        return best


def common_start(a: str, b: str) -> int:
    """How many characters two texts share at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str) -> int:
    """Edits between two texts; what they share at both ends costs next to nothing."""
    start = common_start(a, b)
    a, b = a[start:], b[start:]
    end = common_start(a[::-1], b[::-1])
    return Pattern(a[:len(a) - end]).distance(b[:len(b) - end])


# Characters that two texts must share in the middle to be compared in halves, and texts short enough to be compared whole.
ANCHOR, WHOLE = 12, 40


def aligned_edits(a: str, b: str, most: int) -> int:
    """Edits of one way to turn ``a`` into ``b``, at least their edit distance: cuts both where they share a run of characters."""
    start = common_start(a, b)
    a, b = a[start:], b[start:]
    end = common_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if min(len(a), len(b)) > WHOLE:
        for cut in (len(a) // 2, len(a) // 3, 2 * len(a) // 3):
            at = b.find(a[cut:cut + ANCHOR], max(0, cut - most), cut + most + ANCHOR)
            if at >= 0:
                left = aligned_edits(a[:cut], b[:at], most)
                return left if left > most else left + aligned_edits(a[cut:], b[at:], most)
    return Pattern(a).distance(b)


def triple_counts(text: str) -> np.ndarray:
    """How often each run of three characters occurs, by a hash of ten bits."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount((codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) & 1023, minlength=1024)


def triple_table(texts: list[str]) -> np.ndarray:
    """``triple_counts`` of many texts, a row each."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.repeat(np.cumsum(sizes), sizes)
    at = np.flatnonzero(np.arange(len(codes)) + 2 < ends)
    hashes = (codes[at] * 961 + codes[at + 1] * 31 + codes[at + 2]) & 1023
    return np.bincount(np.repeat(np.arange(len(texts)), sizes)[at] * 1024 + hashes, minlength=1024 * len(texts)).reshape(-1, 1024)


def may_be_near(left: list[str], right: list[str], most: np.ndarray, rows: int = 500) -> np.ndarray:
    """False for pairs that differ in more than ``most`` edits for sure, by the runs of three characters they share."""
    out = np.ones(len(left), bool)
    for i in range(0, len(left), rows):
        a, b = left[i:i + rows], right[i:i + rows]
        shared = np.minimum(triple_table(a), triple_table(b)).sum(axis=1)
        longest = np.array([max(len(x), len(y)) for x, y in zip(a, b)])
        out[i:i + rows] = shared >= longest - 2 - 3 * most[i:i + rows]
    return out


# Pairs that are compared at once, and how many 64-bit integers may tell where their characters stand.
PAIRS, TABLE = 2000, 1 << 22
WIDTHS = 64 * np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48])
# After every so many characters, pairs that differ too much already are given up.
STRIDE = 16


def _distances(left: list[str], right: list[str], most: np.ndarray, alphabet: np.ndarray, words: int) -> np.ndarray:
    """Myers' method for many pairs, with ``words`` integers of 64 bits for a column of each."""
    order = np.argsort([-len(t) for t in right])
    left, right = [left[i] for i in order], [right[i] for i in order]
    pairs = np.arange(len(order))
    code = np.full(0x110000, len(alphabet), np.int32)
    code[alphabet] = np.arange(len(alphabet))

    def placed(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(t) for t in texts])
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return sizes, np.repeat(pairs, sizes), at, code[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]

    rows, pair, at, codes = placed(left)
    equals = np.zeros((len(alphabet) + 1) * words * len(pairs), np.uint64)
    np.bitwise_or.at(equals, (codes * words + (at >> 6)) * len(pairs) + pair, np.uint64(1) << (at & 63).astype(np.uint64))
    columns, pair, at, codes = placed(right)
    first = np.zeros((int(columns.max()), len(pairs)), np.int64)
    first[at, pair] = codes.astype(np.int64) * words * len(pairs) + pair
    up, down = np.full((words, len(pairs)), ~np.uint64(0)), np.zeros((words, len(pairs)), np.uint64)
    one, top = np.uint64(1), np.uint64(63)

    def reached(seen: np.ndarray) -> np.ndarray:
        """Distances of the left texts' first characters, as many as ``seen``, from the right texts so far."""
        # The last column's steps up and down, as far as the left text reaches, lead from its top to the distance.
        inside = np.clip(np.minimum(rows, seen) - 64 * np.arange(words)[:, None], 0, 64)
        mask = np.where(inside == 64, ~np.uint64(0), (one << (inside % 64).astype(np.uint64)) - one)
        steps = np.bitwise_count(up & mask).astype(np.int64) - np.bitwise_count(down & mask)
        return np.minimum(columns, seen) + steps.sum(axis=0)

    out, most = most + 1, most[order]
    # Texts that differ in ``most`` edits never shift against each other by more characters, so no others are compared.
    shift = int(most.max())
    for step in range(len(first)):
        if step and step % STRIDE == 0:
            # Whole texts differ in no fewer edits than beginnings of equal length, but for their difference in length.
            kept = (np.minimum(rows, columns) <= step) | (reached(np.full(len(columns), step)) - np.abs(columns - rows) <= most)
            if kept.mean() < 0.9:
                order, rows, columns, most, first = order[kept], rows[kept], columns[kept], most[kept], first[:, kept]
                up, down = up[:, kept], down[:, kept]
        live, begin = np.searchsorted(-columns, -step, side="left"), first[step]
        if not live:
            break
        more, less = np.ones(live, np.uint64), np.zeros(live, np.uint64)
        for word in range(max(0, step - shift) >> 6, min(words, (step + shift >> 6) + 1)):
            equal, rise, fall = equals[begin[:live] + word * len(pairs)], up[word, :live], down[word, :live]
            across = equal | fall
            equal |= less
            diagonal = (((equal & rise) + rise) ^ rise) | equal
            right_up, right_down = fall | ~(diagonal | rise), rise & diagonal
            shifted, lowered = right_up << one | more, right_down << one | less
            more, less = right_up >> top, right_down >> top
            up[word, :live], down[word, :live] = lowered | ~(across | shifted), shifted & across
    out[order] = reached(np.maximum(rows, columns))
    return out


def edit_distances(left: list[str], right: list[str], most: np.ndarray | None = None) -> np.ndarray:
    """``edit_distance`` of many pairs, those of similar length at once.

    Pairs that differ in more than ``most`` edits may get any larger number than that, which is found sooner.
    """
    if most is None:
        most = np.array([max(len(a), len(b)) for a, b in zip(left, right)], np.int64)
    most = np.asarray(most).astype(np.int64)
    out = np.zeros(len(left), np.int64)
    sizes = np.array([len(t) for t in left], np.int64)
    order = np.argsort(sizes)
    # A column takes as many integers as the longest text of its pairs needs.
    kinds = np.searchsorted(WIDTHS, sizes[order], side="left")
    waiting = [part[i:i + PAIRS] for part in np.split(order, np.flatnonzero(np.diff(kinds)) + 1) for i in range(0, len(part), PAIRS)]
    while waiting:
        at = waiting.pop()
        a, b = [left[i] for i in at], [right[i] for i in at]
        words = -(-len(a[-1]) // 64)
        # Few pairs are compared sooner one by one.
        if len(at) < 8 * words or not words or not any(b):
            out[at] = [edit_distance(x, y) for x, y in zip(a, b)]
            continue
        seen = np.zeros(0x110000, bool)
        seen[np.frombuffer("".join(a).encode("utf-32-le", "surrogatepass"), np.uint32)] = True
        alphabet = np.flatnonzero(seen)
        if (len(alphabet) + 1) * words * len(at) > TABLE:
            waiting += np.array_split(at, 2)
        else:
            out[at] = _distances(a, b, most[at], alphabet, words)
    return out


def edits_at_most(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two texts is ``most`` or less."""
    if abs(len(a) - len(b)) > most:
        return False
    # One edit changes three runs of three characters at most, so near texts share the rest.
    shared = max(len(a), len(b)) - 2 - 3 * most
    if shared > 0 and min(len(a), len(b)) > 2 and np.minimum(triple_counts(a), triple_counts(b)).sum() < shared:
        return False
    return aligned_edits(a, b, most) <= most or edit_distance(a, b) <= most
