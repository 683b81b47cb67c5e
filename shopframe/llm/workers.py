"""Objects that a Python worker builds once and keeps across tasks."""

from __future__ import annotations

from collections.abc import Callable

#: How many objects a worker keeps.
KEPT = 4
_made: dict[str, object] = {}


def once_per_worker(name: str, make: Callable[[], object]) -> object:
    """The object called ``name``; ``make`` builds it on first use. The oldest one goes when there are too many."""
    if name not in _made:
        while len(_made) >= KEPT:
            _made.pop(next(iter(_made)))
        _made[name] = make()
    return _made[name]
