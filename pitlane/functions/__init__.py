"""Column expressions shared by the layers (all built-in, JVM-side)."""

from pitlane.functions.batches import (BATCH_FOLDER_PATTERN, batch_id_to_int,
                                       batch_of_path, int_to_batch_id,
                                       validate_batch_id)
from pitlane.functions.flags import outcome_flags
from pitlane.functions.text import full_name, title_case

__all__ = [
    "BATCH_FOLDER_PATTERN", "batch_id_to_int", "batch_of_path",
    "int_to_batch_id", "validate_batch_id", "outcome_flags", "full_name",
    "title_case",
]
