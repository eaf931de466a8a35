"""Source field names to lake column names.

The source sends PascalCase names (``AdvertisedTrainIdent``); the lake stores
snake_case (``advertised_train_ident``) and flattens nested objects to
``parent__child`` (``Geometry.WGS84`` becomes ``geometry__wgs84``).
"""

from __future__ import annotations

import re

_BOUNDARY_1 = re.compile(r"([A-Z]+)([A-Z][a-z])")
_BOUNDARY_2 = re.compile(r"([a-z])([A-Z])")


def snake_case(name: str) -> str:
    """``TimeAtLocationWithSeconds`` -> ``time_at_location_with_seconds``; ``WGS84`` -> ``wgs84``."""
    s = _BOUNDARY_1.sub(r"\1_\2", name)
    s = _BOUNDARY_2.sub(r"\1_\2", s)
    return s.replace("-", "_").lower()


def flat_name(*parts: str) -> str:
    """Name of a flattened nested field: ``flat_name('Geometry', 'WGS84') == 'geometry__wgs84'``."""
    return "__".join(snake_case(p) for p in parts)


def snake_names(names: list[str]) -> dict[str, str]:
    """Map each name to its snake_case form, refusing two names that collide."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for n in names:
        s = snake_case(n)
        if s in seen and seen[s] != n:
            raise ValueError(f"fields {seen[s]!r} and {n!r} both normalise to {s!r}")
        seen[s] = n
        out[n] = s
    return out
