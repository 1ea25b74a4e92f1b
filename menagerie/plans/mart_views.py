"""The four marts as SQL over the storage tables, for views that outlive a session.

They give what the functions in ``marts`` give, rows and order alike.
"""

from __future__ import annotations

from menagerie.plans.marts import DEFAULT_GENERATIONS
from menagerie.schemas import STAT_COLUMNS


def _with_gaps(amounts: str, key: str, name: str) -> str:
    """Rows of the query ``amounts`` with gaps to the neighbouring amounts.

    Only the distinct amounts are put in order; ties are in order of name, then key.
    """
    return f"""
WITH amounts AS ({amounts}),
levels AS (SELECT creature_amount AS level, min(struct({name}, {key})) AS lowest, max(struct({name}, {key})) AS highest FROM amounts GROUP BY creature_amount),
steps AS (SELECT *, lag(level) OVER (ORDER BY level NULLS LAST) AS below, lead(level) OVER (ORDER BY level NULLS LAST) AS above FROM levels)
SELECT {name}, creature_amount,
       creature_amount - if(struct({name}, {key}) = lowest, below, level) AS diff_previous,
       creature_amount - if(struct({name}, {key}) = highest, above, level) AS diff_next
FROM amounts JOIN steps ON creature_amount <=> level
ORDER BY creature_amount DESC NULLS FIRST, diff_previous NULLS LAST, diff_next NULLS LAST, {name}"""


_CURRENT_TYPES = """
SELECT type_id, count(creature_id) AS members
FROM (SELECT *, max(first_generation) OVER (PARTITION BY creature_id) AS newest FROM type_history)
WHERE first_generation = newest GROUP BY type_id"""

MART_VIEW_SQL = {
    "count_by_type": _with_gaps(
        f"SELECT type_id, type_name, coalesce(members, 0) AS creature_amount FROM types LEFT JOIN ({_CURRENT_TYPES}) USING (type_id)",
        "type_id", "type_name"),
    "count_by_move": _with_gaps(
        "SELECT move_id, move_name, creature_amount FROM moves "
        "LEFT JOIN (SELECT move_id, count(*) AS creature_amount FROM creature_moves GROUP BY move_id) USING (move_id)",
        "move_id", "move_name"),
    "total_stats_rating": f"""
SELECT creature_name, {" + ".join(f"bigint({c})" for c in STAT_COLUMNS)} AS total_stats
FROM creatures LEFT JOIN stats USING (creature_id)
ORDER BY total_stats DESC NULLS FIRST, creature_name""",
    "type_by_generation": f"""
SELECT type_name, {", ".join(f"coalesce(gen_{g}, 0) AS gen_{g}" for g in DEFAULT_GENERATIONS)}
FROM types LEFT JOIN (
  SELECT type_id, {", ".join(f"count_if(first_generation = {g}) AS gen_{g}" for g in DEFAULT_GENERATIONS)}
  FROM type_history GROUP BY type_id) USING (type_id)""",
}
