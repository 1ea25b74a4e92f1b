"""Reference SQL (DuckDB dialect) for the loads and marts, used by the tests.

Each constant states, straight from the ``staged_files`` table, what one job
returns. The SQL shares one prefix of common table expressions that parses
the landed snapshot files.
"""

# Landed records, the kept creature record per id, and the seven tables.
GALAXY_CTES = r"""
WITH routed AS (
  SELECT load_id, file_name, amnd_date, json_data,
         regexp_extract(file_name, '^.*/(creature|generation|type)-[^/]*\.json$', 1) AS collection
  FROM staged_files
),
arrays AS (
  SELECT * FROM routed
  WHERE collection <> '' AND json_data IS NOT NULL AND json_valid(json_data)
    AND json_type(json_data::JSON) = 'ARRAY'
),
recs AS (
  SELECT a.collection, a.load_id, a.file_name, a.amnd_date,
         (e.key::INT) AS position, e.value AS rec
  FROM arrays a, json_each(a.json_data::JSON) e
),
typed AS (
  SELECT *, CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract(rec, '$.id')::VARCHAR AS INT) END AS id
  FROM recs
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY amnd_date, file_name, position, load_id) AS rn
    FROM typed WHERE collection = 'creature' AND id IS NOT NULL
  ) WHERE rn = 1
),
kept_fields AS (
  SELECT id,
         CASE WHEN json_type(rec, '$.name') = 'VARCHAR' THEN json_extract_string(rec, '$.name') END AS name,
         CASE WHEN json_type(rec, '$.species') = 'VARCHAR' THEN json_extract_string(rec, '$.species') END AS species,
         rec
  FROM kept
),
species_t AS (
  SELECT row_number() OVER (ORDER BY species_name)::BIGINT AS species_id, species_name, first_generation
  FROM (
    SELECT e.value ->> '$' AS species_name, min(t.id)::INT AS first_generation
    FROM typed t, json_each(t.rec, '$.species') e
    WHERE t.collection = 'generation' AND t.id IS NOT NULL
      AND json_type(t.rec, '$.species') = 'ARRAY' AND json_type(e.value) <> 'NULL'
    GROUP BY 1
  )
),
move_list AS (
  SELECT k.id AS creature_id, (e.key::INT) AS move_position, e.value ->> '$' AS move_name
  FROM kept_fields k, json_each(k.rec, '$.moves') e
  WHERE json_type(k.rec, '$.moves') = 'ARRAY' AND json_type(e.value) <> 'NULL'
),
moves_t AS (
  SELECT row_number() OVER (ORDER BY move_name)::BIGINT AS move_id, move_name
  FROM (SELECT DISTINCT move_name FROM move_list)
),
types_t AS (
  SELECT id AS type_id,
         CASE WHEN json_type(rec, '$.name') = 'VARCHAR' THEN json_extract_string(rec, '$.name') END AS type_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY amnd_date, file_name, position, load_id) AS rn
    FROM typed WHERE collection = 'type' AND id IS NOT NULL
  ) WHERE rn = 1
),
stats_t AS (
  SELECT id AS creature_id,
    CASE WHEN json_type(rec, '$.stats[0]') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(rec, '$.stats[0]')::VARCHAR AS INT) END AS hp,
    CASE WHEN json_type(rec, '$.stats[1]') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(rec, '$.stats[1]')::VARCHAR AS INT) END AS attack,
    CASE WHEN json_type(rec, '$.stats[2]') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(rec, '$.stats[2]')::VARCHAR AS INT) END AS defense,
    CASE WHEN json_type(rec, '$.stats[3]') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(rec, '$.stats[3]')::VARCHAR AS INT) END AS special_attack,
    CASE WHEN json_type(rec, '$.stats[4]') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(rec, '$.stats[4]')::VARCHAR AS INT) END AS special_defense,
    CASE WHEN json_type(rec, '$.stats[5]') IN ('BIGINT','UBIGINT') THEN try_cast(json_extract(rec, '$.stats[5]')::VARCHAR AS INT) END AS speed
  FROM kept_fields
),
creatures_t AS (
  SELECT k.id AS creature_id, k.name AS creature_name, s.species_id
  FROM kept_fields k JOIN species_t s ON k.species = s.species_name
),
creature_moves_t AS (
  SELECT m.move_id, l.creature_id FROM move_list l JOIN moves_t m USING (move_name)
),
type_entries AS (
  SELECT k.id AS creature_id, try_cast(g.key AS INT) AS generation_key,
         (e.key::INT) AS type_position, e.value ->> '$' AS type_name
  FROM kept_fields k, json_each(k.rec, '$.types_by_generation') g, json_each(g.value) e
  WHERE json_type(k.rec, '$.types_by_generation') = 'OBJECT' AND json_type(g.value) = 'ARRAY'
    AND json_type(e.value) <> 'NULL'
),
lookups AS (
  SELECT te.creature_id, te.generation_key, t.type_id, c.species_id, s.first_generation AS species_first_generation
  FROM type_entries te
  JOIN types_t t ON te.type_name = t.type_name
  JOIN creatures_t c ON te.creature_id = c.creature_id
  JOIN species_t s ON c.species_id = s.species_id
),
history_t AS (
  SELECT DISTINCT type_id, creature_id,
         CASE WHEN generation_key = 0 THEN species_first_generation ELSE generation_key END AS first_generation
  FROM lookups
  WHERE (CASE WHEN generation_key = 0 THEN species_first_generation ELSE generation_key END) IS NOT NULL
),
latest_t AS (
  SELECT type_id, creature_id, first_generation FROM (
    SELECT *, max(first_generation) OVER (PARTITION BY creature_id) AS newest FROM history_t
  ) WHERE first_generation = newest
)
"""

LOAD_SPECIES_SQL = GALAXY_CTES + "SELECT species_id, species_name, first_generation FROM species_t"
LOAD_MOVES_SQL = GALAXY_CTES + "SELECT move_id, move_name FROM moves_t"
LOAD_TYPES_SQL = GALAXY_CTES + "SELECT type_id, type_name FROM types_t"
LOAD_STATS_SQL = GALAXY_CTES + "SELECT * FROM stats_t"
LOAD_CREATURES_SQL = GALAXY_CTES + "SELECT creature_id, creature_name, species_id FROM creatures_t"
LOAD_CREATURE_MOVES_SQL = GALAXY_CTES + "SELECT move_id, creature_id FROM creature_moves_t"
LOAD_TYPE_HISTORY_SQL = GALAXY_CTES + "SELECT type_id, creature_id, first_generation FROM history_t"

TABLE_ROW_COUNTS_SQL = GALAXY_CTES + """
SELECT 'species' AS table_name, count(*)::BIGINT AS row_count FROM species_t
UNION ALL SELECT 'moves', count(*) FROM moves_t
UNION ALL SELECT 'types', count(*) FROM types_t
UNION ALL SELECT 'stats', count(*) FROM stats_t
UNION ALL SELECT 'creatures', count(*) FROM creatures_t
UNION ALL SELECT 'creature_moves', count(*) FROM creature_moves_t
UNION ALL SELECT 'type_history', count(*) FROM history_t
"""

_GAPS = """
SELECT {name}, creature_amount,
       creature_amount - lag(creature_amount) OVER w AS diff_previous,
       creature_amount - lead(creature_amount) OVER w AS diff_next
FROM amounts
WINDOW w AS (ORDER BY creature_amount ASC NULLS LAST, {name}, {id})
ORDER BY creature_amount DESC NULLS FIRST, diff_previous ASC NULLS LAST, diff_next ASC NULLS LAST, {name}
"""

COUNT_BY_TYPE_SQL = GALAXY_CTES + """,
amounts AS (
  SELECT t.type_id, t.type_name, coalesce(c.n, 0)::BIGINT AS creature_amount
  FROM types_t t LEFT JOIN (SELECT type_id, count(creature_id) AS n FROM latest_t GROUP BY 1) c USING (type_id)
)""" + _GAPS.format(name="type_name", id="type_id")

COUNT_BY_MOVE_SQL = GALAXY_CTES + """,
amounts AS (
  SELECT m.move_id, m.move_name, c.n::BIGINT AS creature_amount
  FROM moves_t m LEFT JOIN (SELECT move_id, count(*) AS n FROM creature_moves_t GROUP BY 1) c USING (move_id)
)""" + _GAPS.format(name="move_name", id="move_id")

TOTAL_STATS_RATING_SQL = GALAXY_CTES + """
SELECT c.creature_name,
       (s.hp::BIGINT + s.attack + s.defense + s.special_attack + s.special_defense + s.speed)::BIGINT AS total_stats
FROM creatures_t c LEFT JOIN stats_t s USING (creature_id)
ORDER BY total_stats DESC NULLS FIRST, creature_name
"""

TYPE_BY_GENERATION_SQL = GALAXY_CTES + """
SELECT t.type_name,
""" + ",\n".join(
    f"  coalesce((SELECT count(*) FROM history_t h WHERE h.type_id = t.type_id AND h.first_generation = {g}), 0)::BIGINT AS gen_{g}"
    for g in range(1, 9)
) + "\nFROM types_t t"

LATEST_VERSION_ROWS_SQL = GALAXY_CTES + "SELECT * FROM latest_t"

GROUP_COUNT_SQL = GALAXY_CTES + "SELECT type_id, count(creature_id)::BIGINT AS members FROM latest_t GROUP BY 1"

MOVE_GAPS_SQL = GALAXY_CTES + """,
amounts AS (SELECT move_id, count(*)::BIGINT AS creature_amount FROM creature_moves_t GROUP BY 1)
SELECT move_id, creature_amount,
       creature_amount - lag(creature_amount) OVER w AS diff_previous,
       creature_amount - lead(creature_amount) OVER w AS diff_next
FROM amounts WINDOW w AS (ORDER BY creature_amount, move_id)
"""

LAG_DIFFERENCE_SQL = f"SELECT move_id, creature_amount, diff_previous FROM ({MOVE_GAPS_SQL})"
LEAD_DIFFERENCE_SQL = f"SELECT move_id, creature_amount, diff_next FROM ({MOVE_GAPS_SQL})"

ROW_WISE_TOTAL_SQL = GALAXY_CTES + """
SELECT creature_id, (hp::BIGINT + attack + defense + special_attack + special_defense + speed)::BIGINT AS total_stats
FROM stats_t
"""

MULTI_KEY_SORT_SQL = GALAXY_CTES + """
SELECT creature_id, speed, hp,
       row_number() OVER (ORDER BY speed DESC NULLS FIRST, hp ASC NULLS LAST, creature_id ASC NULLS LAST)::BIGINT AS sort_rank
FROM stats_t
"""

FLATTEN_NESTED_ARRAY_SQL = GALAXY_CTES + "SELECT creature_id, move_position, move_name FROM move_list"

FLATTEN_MAP_OF_ARRAYS_SQL = GALAXY_CTES + "SELECT creature_id, generation_key, type_position, type_name FROM type_entries"

MULTIWAY_LOOKUP_JOIN_SQL = GALAXY_CTES + "SELECT * FROM lookups"

DIMENSION_KEY_LOOKUP_SQL = GALAXY_CTES + """
SELECT k.id AS creature_id, k.species AS species_name, s.species_id
FROM kept_fields k JOIN species_t s ON k.species = s.species_name
"""

DIMENSION_PRESERVING_JOIN_SQL = GALAXY_CTES + """
SELECT t.type_id, t.type_name, c.n::BIGINT AS history_rows
FROM types_t t LEFT JOIN (SELECT type_id, count(*) AS n FROM history_t GROUP BY 1) c USING (type_id)
"""

NULL_TO_ZERO_SQL = GALAXY_CTES + """
SELECT t.type_id, t.type_name, coalesce(c.n, 0)::BIGINT AS creature_amount
FROM types_t t LEFT JOIN (SELECT type_id, count(creature_id) AS n FROM latest_t GROUP BY 1) c USING (type_id)
"""

PIVOT_COUNT_SQL = GALAXY_CTES + "SELECT type_id,\n" + ",\n".join(
    f"  nullif(count(creature_id) FILTER (WHERE first_generation = {g}), 0)::BIGINT AS gen_{g}" for g in range(1, 9)
) + "\nFROM history_t GROUP BY type_id"

SPECIES_FORM_COUNTS_SQL = GALAXY_CTES + """
SELECT s.species_name, s.first_generation, coalesce(c.n, 0)::BIGINT AS creatures
FROM species_t s LEFT JOIN (SELECT species_id, count(*) AS n FROM creatures_t GROUP BY 1) c USING (species_id)
"""

GENERATION_SPECIES_COUNTS_SQL = GALAXY_CTES + """
SELECT s.first_generation, count(*)::BIGINT AS species, coalesce(sum(c.n), 0)::BIGINT AS creatures
FROM species_t s LEFT JOIN (SELECT species_id, count(*) AS n FROM creatures_t GROUP BY 1) c USING (species_id)
GROUP BY 1
"""

DUAL_TYPE_COUNTS_SQL = GALAXY_CTES + """,
cur AS (SELECT DISTINCT l.creature_id, t.type_name FROM latest_t l JOIN types_t t USING (type_id) WHERE t.type_name IS NOT NULL),
per AS (SELECT creature_id, count(*) AS n, min(type_name) AS type_a, max(type_name) AS type_b FROM cur GROUP BY 1)
SELECT type_a, type_b, count(*)::BIGINT AS creatures FROM per WHERE n = 2 GROUP BY 1, 2
"""

MOVE_PAIR_AFFINITY_SQL = GALAXY_CTES + """,
names AS (SELECT DISTINCT creature_id, move_name FROM move_list),
reach AS (SELECT move_name, count(*) AS records FROM names GROUP BY 1)
SELECT a.move_name AS move_a, b.move_name AS move_b, count(*) AS creatures,
       count(*) * (SELECT count(DISTINCT creature_id) FROM names)::DOUBLE / (any_value(ra.records) * any_value(rb.records)) AS lift
FROM names a JOIN names b ON a.creature_id = b.creature_id AND a.move_name < b.move_name
JOIN reach ra ON ra.move_name = a.move_name JOIN reach rb ON rb.move_name = b.move_name
GROUP BY 1, 2
"""

UNBEATEN_CREATURES_SQL = GALAXY_CTES + """,
rated AS (
  SELECT c.creature_id, c.creature_name, s.* EXCLUDE (creature_id),
         (hp + attack + defense + special_attack + special_defense + speed)::BIGINT AS total_stats
  FROM creatures_t c JOIN stats_t s USING (creature_id)
)
SELECT * FROM rated r
WHERE total_stats IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM rated o
  WHERE o.total_stats > r.total_stats AND o.hp >= r.hp AND o.attack >= r.attack AND o.defense >= r.defense
    AND o.special_attack >= r.special_attack AND o.special_defense >= r.special_defense AND o.speed >= r.speed
)
"""
