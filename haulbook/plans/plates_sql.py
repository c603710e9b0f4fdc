"""DuckDB reference queries for the plate reconciliation analyses."""

from haulbook.plans import sql_fragments as sql

PLATE_RECONCILE = f"""
SELECT processo_id, viagem, coalesce(plate, '') AS plate, tracker_plate, status
FROM {sql.CHECKED_LEGS}
"""

TRACKER_FIRST_PLATE = f"""
SELECT trip_key, min(linha) AS linha, first(seen ORDER BY linha) AS plate, count(*) AS row_count,
       count(DISTINCT nullif(seen, '')) AS plates
FROM {sql.TRACKER_TRIP_RECORDS} GROUP BY ALL
"""

RECONCILIATION_SCORECARD = f"""
SELECT filial_id, month, count(*) AS row_count, {sql.OUTCOME_COUNTS},
       mismatch / nullif(ok + mismatch, 0) AS mismatch_rate
FROM {sql.CHECKED_LEGS} GROUP BY filial_id, month
"""

TOP_MISMATCH_PLATES = f"""
WITH counted AS (
    SELECT filial_id, plate, count(*) FILTER (status = 'mismatch') AS mismatches,
           count(*) AS checked
    FROM {sql.CHECKED_LEGS} WHERE status IN ('ok', 'mismatch') GROUP BY ALL HAVING mismatches > 0
)
SELECT filial_id,
       CAST(row_number() OVER (PARTITION BY filial_id ORDER BY mismatches DESC, checked, plate)
            AS INT) AS place,
       plate, mismatches, checked
FROM counted QUALIFY place <= 10
"""

PLATE_MISMATCH_CAUSES = f"""
WITH legs AS MATERIALIZED ({PLATE_RECONCILE}), sightings AS MATERIALIZED {sql.TRACKER_TRIP_RECORDS}
SELECT DISTINCT processo_id, plate, viagem, tracker_plate,
    CASE WHEN tracker_plate IN ('', 'NAN') THEN 'tracker_blank'
         WHEN EXISTS (FROM sightings WHERE trip_key = CAST(viagem AS VARCHAR) AND seen = plate)
             THEN 'later_tracker_row'
         WHEN replace(plate, '.', '') = replace(tracker_plate, '.', '') THEN 'punctuation'
         WHEN length(plate) = 7 AND plate[:4] = tracker_plate[:4] AND plate[6:] = tracker_plate[6:]
              AND least(plate[5], tracker_plate[5]) BETWEEN '0' AND '9'
              AND abs(unicode(plate[5]) - unicode(tracker_plate[5])) = unicode('A') - unicode('0')
             THEN 'plate_pattern'
         WHEN levenshtein(plate, tracker_plate) = 1 THEN 'one_character'
         WHEN EXISTS (FROM legs o WHERE o.processo_id = l.processo_id AND o.status = 'ok')
             THEN 'other_leg'
         ELSE 'different_truck' END AS cause
FROM legs l WHERE status = 'mismatch'
"""

PLATE_ALIAS_GROUPS = f"""
WITH RECURSIVE aliases AS (
    SELECT plate AS a, tracker_plate AS b FROM {sql.CHECKED_LEGS}
    WHERE length(plate) = 7 AND length(tracker_plate) = 7
      AND {sql.hamming_distance("plate", "tracker_plate")} = 1
), {sql.reachability_cte("aliases")},
used AS (
    SELECT node, count(plate) AS uses
    FROM (SELECT DISTINCT node FROM reachable) LEFT JOIN {sql.LEGS} ON plate = node GROUP BY ALL
)
SELECT r.node AS plate, own.uses, first(other ORDER BY theirs.uses DESC, other) AS canonical,
       count(*) AS group_size
FROM reachable r JOIN used own ON own.node = r.node JOIN used theirs ON theirs.node = other
GROUP BY ALL
"""
