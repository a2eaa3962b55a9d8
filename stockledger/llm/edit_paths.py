"""Sequences of edits that share their beginnings.

Each path is a node: its last edit and a link to the path without it, so growing a
path never copies it.  Nodes also link to their ancestors 1, 2, 4, ... edits back
and hold a rolling hash of the whole path.  Two paths are compared by searching
for their longest common prefix over those ancestors, in logarithmic time; where
hashes agree, the edits are checked, so a collision can't change the order.
"""

from __future__ import annotations

ROOT = 0


class EditPaths:
    """A growing forest of edit paths; ``ROOT`` is the empty one."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self._modulus = modulus
        self._edit, self._hash, self._depth = [""], [0], [0]
        self._back: list[tuple[int, ...]] = [()]

    def __len__(self) -> int:
        return len(self._edit)

    def extend(self, path: int, edit: str) -> int:
        """The path that continues ``path`` by one edit."""
        back, level = [path], 0
        while level < len(self._back[back[level]]):
            back.append(self._back[back[level]][level])
            level += 1
        self._edit.append(edit)
        self._hash.append((self._hash[path] * 1_000_003 + ord(edit)) % self._modulus)
        self._depth.append(self._depth[path] + 1)
        self._back.append(tuple(back))
        return len(self._edit) - 1

    def _first(self, path: int, edits: int) -> int:
        """The first ``edits`` edits of a path."""
        drop, level = self._depth[path] - edits, 0
        while drop:
            if drop & 1:
                path = self._back[path][level]
            drop, level = drop >> 1, level + 1
        return path

    def _difference(self, a: int, b: int) -> tuple[str, str] | None:
        """The first edits in which two paths of one length differ, found edit by edit."""
        found = None
        while a != b:
            if self._edit[a] != self._edit[b]:
                found = self._edit[a], self._edit[b]
            a, b = self._back[a][0], self._back[b][0]
        return found

    def less(self, a: int, b: int) -> bool:
        """Whether path ``a`` comes before ``b`` in text order."""
        shared = min(self._depth[a], self._depth[b])
        x, y = self._first(a, shared), self._first(b, shared)
        if self._hash[x] == self._hash[y]:
            found = self._difference(x, y)
            return found[0] < found[1] if found else self._depth[a] < self._depth[b]
        for level in reversed(range(len(self._back[x]))):
            if level < len(self._back[x]):
                up, other = self._back[x][level], self._back[y][level]
                if self._hash[up] != self._hash[other]:
                    x, y = up, other
        before = self._difference(self._back[x][0], self._back[y][0])
        first, second = before or (self._edit[x], self._edit[y])
        return first < second

    def common(self, paths: list[int]) -> int:
        """The longest path that all the given ones begin with."""
        shared = min(self._depth[path] for path in paths)
        paths = [self._first(path, shared) for path in paths]
        while len(set(paths)) > 1:
            levels = range(len(self._back[paths[0]]))
            apart = [n for n in levels if len({self._back[path][n] for path in paths}) > 1]
            paths = [self._back[path][apart[-1] if apart else 0] for path in paths]
        return paths[0]

    def edits(self, path: int, since: int = ROOT) -> str:
        """The edits of ``path`` after those of its beginning ``since``."""
        found = []
        while path != since:
            found.append(self._edit[path])
            path = self._back[path][0]
        return "".join(reversed(found))
