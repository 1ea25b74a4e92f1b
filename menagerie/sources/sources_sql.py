"""Reference SQL (DuckDB dialect) for the listing and landing jobs, used by the tests."""

from menagerie.plans.galaxy_sql import GALAXY_CTES

LISTING_CTES = r"""
WITH entries AS (
  SELECT p.page_id, p.collection, p.fetched_at, p.total_count,
         p.req_offset + (u.i - 1) AS position, p.results[u.i].name AS name, p.results[u.i].url AS url
  FROM catalog_pages p, LATERAL (SELECT unnest(range(1, len(p.results) + 1)) AS i) u
  WHERE p.status = 200 AND p.results IS NOT NULL
),
listing AS (
  SELECT collection, position, name, url, total_count FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, position ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM entries
  ) WHERE rn = 1
)
"""

PAGED_CATALOG_SCAN_SQL = LISTING_CTES + "SELECT collection, position, name, url, total_count FROM listing"

FILE_PATTERN_ROUTING_SQL = r"""
SELECT load_id, file_name,
       nullif(regexp_extract(file_name, '^.*/(creature|generation|type)-[^/]*\.json$', 1), '') AS collection
FROM staged_files
"""

INSERT_CHANGE_FILTER_SQL = r"""
SELECT load_id, collection, 'INSERT' AS action FROM (
  SELECT load_id, regexp_extract(file_name, '^.*/(creature|generation|type)-[^/]*\.json$', 1) AS collection
  FROM staged_files
) WHERE collection <> ''
"""

COLLECTION_COUNT_SQL = GALAXY_CTES + """
SELECT collection, count(*)::BIGINT AS records, count(DISTINCT id)::BIGINT AS distinct_ids
FROM typed GROUP BY 1
"""

DISTINCT_VALUES_SQL = GALAXY_CTES + """
SELECT DISTINCT t.load_id, e.value ->> '$' AS move_name
FROM typed t, json_each(t.rec, '$.moves') e
WHERE t.collection = 'creature' AND json_type(t.rec, '$.moves') = 'ARRAY' AND json_type(e.value) <> 'NULL'
"""

DUPLICATE_LANDED_FILES_SQL = r"""
WITH r AS (
  SELECT load_id, file_name, amnd_date, json_data,
         regexp_extract(file_name, '^.*/(creature|generation|type)-[^/]*\.json$', 1) AS collection
  FROM staged_files
), c AS (
  SELECT *, first_value(load_id) OVER (PARTITION BY collection, json_data ORDER BY amnd_date, load_id) AS original_load_id
  FROM r WHERE collection <> '' AND json_data IS NOT NULL
)
SELECT load_id, file_name, original_load_id FROM c WHERE load_id <> original_load_id
"""

URL_ID_EXTRACT_SQL = LISTING_CTES + r"""
, urls AS (
  SELECT url FROM listing UNION SELECT url FROM creature_docs UNION SELECT url FROM generation_docs
)
SELECT url,
       nullif(regexp_extract(url, '^.*/(creature|generation|type)/([0-9]+)/?$', 1), '') AS resource,
       try_cast(nullif(regexp_extract(url, '^.*/(creature|generation|type)/([0-9]+)/?$', 2), '') AS BIGINT) AS id
FROM urls WHERE url IS NOT NULL
"""

_SAVED = GALAXY_CTES.rstrip() + """,
saved AS (
  SELECT c.collection, coalesce(n, 0)::BIGINT AS saved_offset
  FROM (VALUES ('creature'), ('generation'), ('type')) c(collection)
  LEFT JOIN (SELECT collection, count(DISTINCT id) AS n FROM typed WHERE id IS NOT NULL GROUP BY 1) s USING (collection)
)
"""

OFFSET_INCREMENTAL_EXTRACT_SQL = _SAVED + LISTING_CTES.replace("WITH entries", ", entries", 1) + """
SELECT l.collection, s.saved_offset, l.position, l.name, l.url
FROM listing l JOIN saved s USING (collection) WHERE l.position >= s.saved_offset
"""

SNAPSHOT_LISTING_DIFF_SQL = GALAXY_CTES.rstrip() + LISTING_CTES.replace("WITH entries", ", entries", 1) + r"""
, listed AS (
  SELECT DISTINCT collection,
         try_cast(nullif(regexp_extract(url, '^.*/(creature|generation|type)/([0-9]+)/?$', 2), '') AS BIGINT) AS id
  FROM listing
), saved_ids AS (
  SELECT DISTINCT collection, id::BIGINT AS id FROM typed WHERE id IS NOT NULL
)
SELECT collection, id, 'unsaved' AS side FROM (SELECT * FROM listed WHERE id IS NOT NULL EXCEPT SELECT * FROM saved_ids)
UNION ALL
SELECT collection, id, 'unlisted' AS side FROM (SELECT * FROM saved_ids EXCEPT SELECT * FROM listed WHERE id IS NOT NULL)
"""
