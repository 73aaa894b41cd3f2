"""What a Python worker keeps from task to task, for one kind of work at a time.

Spark uses its Python workers again for later stages. What a stage kept to
save time would fill their memory beside all that follows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Kept = TypeVar("Kept")
_kept: dict[tuple, object] = {}


def keep(make: Callable[..., Kept], *args: str) -> Kept:
    """make(*args), made once for all tasks in a row that ask for it; it replaces what other work kept."""
    if (make, args) not in _kept:
        forget()
        _kept[make, args] = make(*args)
    return _kept[make, args]


def forget() -> None:
    """Frees what earlier tasks kept; for work that keeps nothing itself."""
    _kept.clear()
