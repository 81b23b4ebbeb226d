"""Common table expressions (CTEs) used to build the queries' DuckDB statements.

These are simple reference implementations, without any scalability optimizations.
"""

from __future__ import annotations

from segue.operators.entries import ENTITIES
from segue.sources.tables import TEXT_FIELDS

IS_ID_LIST = "coalesce(regexp_full_match(track_ids, '[0-9]{1,9}(,[0-9]{1,9})*'), false)"
ID_LIST = f"CASE WHEN {IS_ID_LIST} THEN string_split(track_ids, ',')::INT[] END"

ARCHIVE = "entries AS (FROM playlist_tracks)"

CURRENT_VERSIONS = """
current_versions AS (
    FROM playlist_updates
    QUALIFY row_number() OVER (
        PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, update_no DESC) = 1),
updated AS (
    SELECT pid, pos, track_uri, artist_uri, album_uri, NULL::BIGINT AS update_no
    FROM playlist_tracks ANTI JOIN current_versions USING (pid)
    UNION ALL
    SELECT pid, t.pos, t.track_uri, t.artist_uri, t.album_uri, update_no
    FROM (SELECT pid, update_no, unnest(tracks) AS t FROM current_versions))"""

REQUEST_LINES = f"""
requests AS (
    SELECT line_no AS request_id, pid, coalesce({ID_LIST}, []) AS seeds
    FROM request_lines WHERE coalesce(track_ids, '') = '' OR {IS_ID_LIST})"""

USABLE_PREDICTIONS = f"""
usable AS (SELECT *, {ID_LIST} AS picks FROM prediction_lines WHERE {IS_ID_LIST}),
latest AS (FROM usable QUALIFY line_no = max(line_no) OVER (PARTITION BY pid))"""

NEIGHBORS = """
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst)::INT AS rank
    FROM edges),
lists AS MATERIALIZED (SELECT src, list(dst ORDER BY rank) AS followers FROM neighbors GROUP BY src)"""

SEEDS = "seeds AS (SELECT DISTINCT request_id, unnest(seeds) AS src FROM requests)"


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])}\n{parts[-1]}"


def slices(max_files: int | None = None) -> str:
    """Build CTEs for slice files (``named``), valid ``slices``, and their ``playlists`` and ``entries``."""

    def type_mismatch_sql(json_expr: str, *allowed_types: str) -> str:
        return f"json_type({json_expr}) NOT IN {('NULL', *allowed_types)}"

    integer_types = ("BIGINT", "UBIGINT")
    text_type_mismatch = " OR ".join(
        type_mismatch_sql(f"entry->'{name}'", "VARCHAR") for name in TEXT_FIELDS
    )
    return f"""
named AS (
    FROM slice_files WHERE lower(file_name) LIKE 'mpd.slice%.json'
    ORDER BY file_name LIMIT {max_files or "ALL"}),
documents AS MATERIALIZED (
    SELECT file_name, CASE WHEN json_valid(json_text) THEN json_text END::JSON AS document FROM named),
listed AS MATERIALIZED (
    SELECT file_name, unnest(document->'$.playlists[*]') AS playlist FROM documents),
held AS MATERIALIZED (
    SELECT file_name, pid, unnest(tracks) AS entry
    FROM (SELECT file_name, playlist->>'pid' AS pid, playlist->'$.tracks[*]' AS tracks FROM listed)),
slices AS (
    SELECT file_name FROM documents WHERE json_type(document->'playlists') = 'ARRAY'
    EXCEPT
    SELECT file_name FROM listed
    WHERE {type_mismatch_sql("playlist", "OBJECT")} OR {type_mismatch_sql("playlist->'pid'", *integer_types)}
       OR {type_mismatch_sql("playlist->'tracks'", "ARRAY")}
    EXCEPT
    SELECT file_name FROM held
    WHERE {type_mismatch_sql("entry", "OBJECT")} OR {type_mismatch_sql("entry->'pos'", *integer_types)} OR {text_type_mismatch}),
playlists AS (
    SELECT file_name, TRY_CAST(playlist->>'pid' AS BIGINT) AS pid,
           coalesce(json_array_length(playlist->'tracks'), 0) AS n_entries
    FROM listed SEMI JOIN slices USING (file_name)),
entries AS (
    SELECT file_name, TRY_CAST(pid AS BIGINT) AS pid, TRY_CAST(entry->>'pos' AS BIGINT) AS pos,
           {", ".join(f"entry->>'{name}' AS {name}" for name in TEXT_FIELDS)}
    FROM held SEMI JOIN slices USING (file_name))"""


def model(*entities: str) -> str:
    """Build the per-entity ``items``, ``ids``, ``places``, ``pairs`` and ``edges`` CTEs from ``entries``."""
    items_sql = " UNION ALL ".join(
        f"SELECT '{e}' AS entity, pid, pos, {e}_uri AS uri, {e}_name AS title FROM entries"
        for e in entities or ENTITIES
    )
    return f"""
items AS ({items_sql}),
ids AS (
    SELECT entity, uri, count(*) AS freq,
           (row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, uri) - 1)::INT AS id
    FROM items WHERE uri IS NOT NULL GROUP BY entity, uri),
encoded AS (FROM items JOIN ids USING (entity, uri)),
places AS (
    SELECT *, (row_number() OVER (PARTITION BY entity, pid ORDER BY pos, id) - 1)::INT AS place
    FROM (SELECT DISTINCT entity, pid, pos, id, uri FROM encoded
          WHERE pid IS NOT NULL AND pos IS NOT NULL)),
pairs AS (
    SELECT a.entity, a.pid, a.place, a.distance, a.id AS src, b.id AS dst,
           a.uri AS src_uri, b.uri AS dst_uri, 5 - a.distance AS weight
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS distance FROM places) a
    JOIN places b ON b.entity = a.entity AND b.pid = a.pid AND b.place = a.place + a.distance),
edges AS (
    SELECT entity, src, dst, src_uri, dst_uri, sum(weight)::BIGINT AS weight
    FROM pairs GROUP BY ALL)"""


TRACK_MODEL = f"{ARCHIVE}, {model('track')}"
ALL_MODELS = f"{ARCHIVE}, {model()}"

LOOKUP_MAPS = """
SELECT entity, 'index2uri' AS kind, id::VARCHAR AS map_key, uri AS map_value FROM ids
UNION ALL SELECT entity, 'uri2index', uri, id::VARCHAR FROM ids
UNION ALL SELECT entity, 'index2title', id::VARCHAR, max(title)
          FROM encoded WHERE title IS NOT NULL GROUP BY entity, id
UNION ALL SELECT entity, 'title2index', title, max(id)::VARCHAR
          FROM encoded WHERE title IS NOT NULL GROUP BY entity, title"""

SHARDS = """
sequences AS (
    SELECT entity, pid, list(id ORDER BY place) AS item_ids,
           row_number() OVER (PARTITION BY entity ORDER BY pid) - 1 AS row_no
    FROM places GROUP BY entity, pid),
shards AS (
    SELECT entity, pid, item_ids,
           format('pp.slice.{}-{}', row_no // 1000 * 1000, row_no // 1000 * 1000 + 999) AS shard,
           (row_no % 1000)::INT AS line_in_shard,
           pid || ',' || array_to_string(item_ids, ',') AS line
    FROM sequences)"""


def challenge(entity: str = "track") -> str:
    """Build CTEs for the challenge playlist entries (``shown``) and the encoded playlists (``requests``)."""
    return f"""
shown AS (
    SELECT pid, t.pos AS pos, t.{entity}_uri AS uri, t.{entity}_name AS title, id
    FROM (SELECT pid, unnest(tracks) AS t FROM challenge_playlists)
    LEFT JOIN ids ON ids.uri = t.{entity}_uri),
requests AS (
    SELECT pid AS request_id, pid,
           coalesce(list(id ORDER BY pos, id) FILTER (id IS NOT NULL), []) AS seeds
    FROM challenge_playlists
    LEFT JOIN (SELECT DISTINCT pid, pos, id FROM shown WHERE pos IS NOT NULL) USING (pid)
    GROUP BY pid)"""


def build_uri_edges_cte(
    name: str, source_sql: str, tie_breaker: str = "track_uri"
) -> str:
    """Build the CTE ``name`` of edges between URIs in ``source_sql``, ordering ``pos`` ties by ``tie_breaker``."""
    return f"""
{name}_places AS (
    SELECT pid, track_uri, row_number() OVER (PARTITION BY pid ORDER BY pos, {tie_breaker}) AS place
    FROM (SELECT DISTINCT * FROM ({source_sql}) WHERE pos IS NOT NULL AND track_uri IS NOT NULL)),
{name} AS (
    SELECT a.track_uri AS src_uri, b.track_uri AS dst_uri, sum(5 - distance)::BIGINT AS weight
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS distance FROM {name}_places) a
    JOIN {name}_places b ON b.pid = a.pid AND b.place = a.place + distance
    GROUP BY ALL)"""


def build_round_robin_cte(length: int, single_round: bool = False) -> str:
    """Build the ``picks`` CTE for ``requests``; each recursive step processes one seed or ends the round."""
    pool_sql = f"(SELECT coalesce(list(id ORDER BY id), []) FROM ids WHERE id < 1000 AND NOT {single_round})"
    return f"""{NEIGHBORS},
pool AS MATERIALIZED (SELECT {pool_sql} AS popular),
turns(request_id, seeds, todo, picks, via, mark, done) AS (
    SELECT request_id, seeds, list_reverse(seeds)[:5], []::INT[], []::INT[], 0::BIGINT, false
    FROM (SELECT request_id, if(len(seeds) = 0, popular[:5], seeds) AS seeds FROM requests, pool)
    UNION ALL
    SELECT request_id, seeds,
           CASE WHEN len(todo) > 0 THEN todo[2:]
                WHEN len(grown) - mark > 5 THEN seeds[:5] ELSE seeds END,
           grown, list_resize(via, len(grown), todo[1]),
           if(len(todo) > 0, mark, len(grown)),
           len(grown) = {length} OR len(todo) = 0 AND ({single_round} OR len(grown) = mark)
    FROM (
        SELECT turns.*, list_concat(picks, list_filter(
                   CASE WHEN len(todo) > 0 THEN coalesce(followers, [])
                        WHEN len(picks) = mark THEN popular ELSE [] END,
                   lambda item: item NOT IN seeds AND item NOT IN picks)[:5])[:{length}] AS grown
        FROM turns LEFT JOIN lists ON src = todo[1], pool
        WHERE NOT done)),
picks AS (
    SELECT request_id, generate_subscripts(picks, 1)::INT AS rank,
           unnest(picks) AS id, unnest(via) AS via
    FROM turns WHERE done)"""
