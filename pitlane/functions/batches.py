"""Batch identifiers.

A batch is a landing folder named ``YYYY-MM`` (four digits, a hyphen, two
digits).  Ids are compared as text, which orders fixed-width ids correctly;
the event log stores the same id as the integer ``YYYYMM``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A batch folder name: four digits, a hyphen and two digits.
BATCH_ID_RE = re.compile(r"^\d{4}-\d{2}$")
# A path directly below landing/ whose first folder is a batch.
BATCH_FOLDER_PATTERN = r"^landing/(\d{4}-\d{2})/.+"


def validate_batch_id(batch_id: str | None) -> str:
    """Return the id when it is a well-formed batch id; raise otherwise."""
    if batch_id is None or not str(batch_id).strip():
        raise ValueError("batch id must not be empty")
    batch_id = str(batch_id)
    if not BATCH_ID_RE.match(batch_id):
        raise ValueError(f"batch id {batch_id!r} is not of the form YYYY-MM")
    return batch_id


def batch_of_path(path: str | Column) -> Column:
    """Batch id of a landing path, or NULL when it lies outside a batch."""
    col = F.col(path) if isinstance(path, str) else path
    found = F.regexp_extract(col, BATCH_FOLDER_PATTERN, 1)
    return F.when(found != "", found)


def batch_id_to_int(batch_id: str | Column) -> Column:
    """``'2025-09'`` → ``202509``."""
    col = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.regexp_replace(col, "-", "").cast("int")


def int_to_batch_id(value: str | Column) -> Column:
    """``202509`` → ``'2025-09'``."""
    col = F.col(value) if isinstance(value, str) else value
    text = F.lpad(col.cast("string"), 6, "0")
    return F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2))
