"""Domain-free DataFrame operators."""

from menagerie.operators.choice import first_by, latest_by
from menagerie.operators.sequence import bucketed_ids, global_row_numbers
from menagerie.operators.skyline import unbeaten_rows

__all__ = [
    "first_by", "latest_by", "bucketed_ids", "global_row_numbers",
     "unbeaten_rows",
]
