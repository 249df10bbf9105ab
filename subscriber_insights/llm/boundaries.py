"""An ordered set of byte offsets in compressed containers, asked for its k-th member.

Offsets are dealt to containers of 65,536 values by their upper bits. A container is a run,
a sorted array or a bitmap, whichever is smallest, and the cardinalities are added up, so
`select` finds a container by binary search and looks at that one alone.
"""

import numpy as np

SPAN = 1 << 16
#: A sorted array of 2-byte values is smaller than a bitmap up to this many members.
ARRAY_MOST = SPAN // 16
ONES = np.array([x.bit_count() for x in range(256)], "i8")


class Run:
    """All values from `first` on, without a gap."""

    def __init__(self, first: int):
        self.first = first

    def select(self, k: int) -> int:
        return self.first + k


class Sorted:
    """Up to ARRAY_MOST values, one by one."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype("u2")

    def select(self, k: int) -> int:
        return int(self.values[k])


class Bitmap:
    """One bit for each possible value."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[values] = True
        self.bytes = np.packbits(bits, bitorder="little")

    def select(self, k: int) -> int:
        before = ONES[self.bytes].cumsum()
        byte = int(before.searchsorted(k, "right"))
        rest = k - (int(before[byte - 1]) if byte else 0)
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bytes[byte : byte + 1], bitorder="little"))[rest])


class BoundarySet:
    """Offsets at which a text may be cut; `count` is how many there are."""

    def __init__(self, offsets: np.ndarray):
        """`offsets` ascend and differ."""
        keys = offsets >> 16
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.bases = keys[starts] << 16
        self.ends = np.append(starts[1:], len(offsets))
        self.count = len(offsets)
        self.containers = [_container(x - base) for x, base in zip(np.split(offsets, starts[1:]), self.bases)]

    @classmethod
    def all_up_to(cls, last: int) -> "BoundarySet":
        """Every offset from 0 to `last`: runs only."""
        found = cls.__new__(cls)
        found.count = last + 1
        found.bases = np.arange(0, last + 1, SPAN)
        found.ends = np.minimum(found.bases + SPAN, last + 1)
        found.containers = [Run(0)] * len(found.bases)
        return found

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 0."""
        at = int(self.ends.searchsorted(k, "right"))
        return int(self.bases[at]) + self.containers[at].select(k - (int(self.ends[at - 1]) if at else 0))


def _container(values: np.ndarray) -> Run | Sorted | Bitmap:
    if values[-1] - values[0] == len(values) - 1:
        return Run(int(values[0]))
    return Sorted(values) if len(values) <= ARRAY_MOST else Bitmap(values)
