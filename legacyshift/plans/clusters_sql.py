"""Reference SQL (DuckDB dialect) for the vehicle link clusters (a recursive reachability query)."""

VEHICLE_LINK_CLUSTERS_SQL = """
WITH RECURSIVE
rec AS (
  SELECT DISTINCT isn, substring(nullif(trim(vin), ''), 1, 17) AS base,
         nullif(trim(reg_num), '') AS plate, nullif(trim(personnel_id), '') AS owner
  FROM vehicle_src
),
r AS (SELECT * FROM rec WHERE base IS NOT NULL),
edges AS (
  SELECT DISTINCT a.base AS x, b.base AS y FROM r a JOIN r b ON a.plate = b.plate AND a.base <> b.base
  UNION
  SELECT DISTINCT a.base, b.base FROM r a JOIN r b ON a.owner = b.owner AND a.base <> b.base
),
reach(node, comp) AS (
  SELECT DISTINCT base, base FROM r
  UNION
  SELECT e.x, reach.comp FROM reach JOIN edges e ON e.y = reach.node
),
comp AS (SELECT node, min(comp) AS cluster FROM reach GROUP BY node)
SELECT node AS base_vin, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM comp
"""
