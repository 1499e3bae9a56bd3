"""Text cleaning used by silver and the lookup.

``title_case`` upper-cases the first character of every space-separated word
and lower-cases the rest (Unicode rules), leaving spacing alone:
``'ABC-de fG'`` becomes ``'Abc-de Fg'`` and ``'McKAY'`` becomes ``'Mckay'``.
Lookup keys and dimension attributes are compared after it, so input case
never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: str | Column) -> Column:
    """Capitalise each space-separated word, lower-casing the rest."""
    return F.initcap(F.col(col) if isinstance(col, str) else col)


def full_name(name_struct: str = "name") -> Column:
    """Given and family name joined by one space, skipping NULL parts.

    Both parts NULL, or the whole struct NULL, gives ``''``.
    """
    return F.concat_ws(" ", F.col(f"{name_struct}.givenName"),
                       F.col(f"{name_struct}.familyName"))
