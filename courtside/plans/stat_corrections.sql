-- Lines with two or more distinct versions of their values.
SELECT stat_id, CAST(count(DISTINCT v) AS INTEGER) AS versions, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched,
       list_filter([
         CASE WHEN count(DISTINCT v.pts) + max(CAST(v.pts IS NULL AS INTEGER)) > 1 THEN 'pts' END,
         CASE WHEN count(DISTINCT v.ast) + max(CAST(v.ast IS NULL AS INTEGER)) > 1 THEN 'ast' END,
         CASE WHEN count(DISTINCT v.reb) + max(CAST(v.reb IS NULL AS INTEGER)) > 1 THEN 'reb' END,
         CASE WHEN count(DISTINCT v.dreb) + max(CAST(v.dreb IS NULL AS INTEGER)) > 1 THEN 'dreb' END,
         CASE WHEN count(DISTINCT v.stl) + max(CAST(v.stl IS NULL AS INTEGER)) > 1 THEN 'stl' END,
         CASE WHEN count(DISTINCT v.blk) + max(CAST(v.blk IS NULL AS INTEGER)) > 1 THEN 'blk' END,
         CASE WHEN count(DISTINCT v.turnover) + max(CAST(v.turnover IS NULL AS INTEGER)) > 1 THEN 'turnover' END,
         CASE WHEN count(DISTINCT v.min) + max(CAST(v.min IS NULL AS INTEGER)) > 1 THEN 'min' END
       ], lambda x: x IS NOT NULL) AS changed
FROM (SELECT r.id AS stat_id, fetched_at,
             {'pts': r.pts, 'ast': r.ast, 'reb': r.reb, 'dreb': r.dreb, 'stl': r.stl,
              'blk': r.blk, 'turnover': r.turnover, 'min': r.min} AS v
      FROM (SELECT fetched_at, unnest(data) AS r FROM stat_pages
            WHERE data IS NOT NULL AND meta IS NOT NULL))
GROUP BY stat_id HAVING count(DISTINCT v) >= 2
