"""A bounded memory of encoded text pieces, so that each common word is encoded once per worker."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterable
from typing import Generic, TypeVar

T = TypeVar("T")


class PieceMemo(Generic[T]):
    """Remembers ``encode_new``'s result for each piece.

    ``encode_new`` gets a list of pieces and yields one result for each. At most about
    ``max_characters`` are held, in two halves: when the newer one is full, the older one is
    forgotten, but for what is used again. So common pieces stay.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[T]], max_characters: int = 6_000_000):
        self.encode_new, self.max_characters = encode_new, max_characters
        self.known: dict[str, T] = {}
        self.older: dict[str, T] = {}
        self.held = 0

    def look_up(self, pieces: Iterable[str]) -> dict[str, T]:
        """A mapping that holds the result of every one of ``pieces``."""
        if self.held > self.max_characters // 2:
            self.known, self.older, self.held = {}, self.known, 0
        if missing := set(pieces).difference(self.known):
            again = {p for p in missing if p in self.older}
            self.known.update((p, self.older[p]) for p in again)
            new = list(missing - again)
            self.known.update(zip(new, self.encode_new(new), strict=True))
            self.held += sum(map(len, missing))
        return self.known

    def results(self, pieces: list[str]) -> list[T]:
        """The result of each of ``pieces``, in order. None of the results may be None."""
        found = list(map(self.known.get, pieces))
        if gaps := [i for i, result in enumerate(found) if result is None]:
            known = self.look_up([pieces[i] for i in gaps])
            for i in gaps:
                found[i] = known[pieces[i]]
        return found


_LAST_USED: dict[tuple[Callable, Hashable], object] = {}


def forget_last_used() -> None:
    """Free what `last_used` keeps, for a task that needs the worker's memory for something else."""
    if _LAST_USED:
        _LAST_USED.clear()
        gc.collect()


def last_used(make: Callable[[Hashable], T], argument: Hashable) -> T:
    """``make(argument)``, kept for the next tasks of this worker until it needs another one.

    So a worker that turns from one operator to the next holds only one large memory.
    """
    if (make, argument) not in _LAST_USED:
        forget_last_used()
        _LAST_USED[make, argument] = make(argument)
    return _LAST_USED[make, argument]
