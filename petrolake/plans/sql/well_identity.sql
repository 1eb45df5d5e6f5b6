-- DuckDB reference for the well_identity query: every pair of rows, then chains of matches.
WITH RECURSIVE named AS (
  SELECT DISTINCT well_id, regexp_replace(lower(strip_accents(well_name)), '[^\p{L}\p{N}]', '', 'g') AS name, tvd_depth, lateral_length
  FROM well_landing
  WHERE well_id IS NOT NULL AND well_name IS NOT NULL AND NOT isnan(tvd_depth) AND NOT isnan(lateral_length)
),
used AS (SELECT * FROM named WHERE name <> ''),
links AS (
  SELECT DISTINCT a.well_id AS a, b.well_id AS b
  FROM used a JOIN used b
    ON b.tvd_depth > a.tvd_depth - 1 AND b.tvd_depth < a.tvd_depth + 1
   AND abs(a.tvd_depth - b.tvd_depth) < 75e-2 AND abs(a.lateral_length - b.lateral_length) < 75e-2
   AND levenshtein(a.name, b.name) <= 1
),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS well_id, min(b) AS physical_well_id, count(*) AS ids FROM reached GROUP BY a
