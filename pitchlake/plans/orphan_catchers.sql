, batter AS (SELECT DISTINCT batter_id FROM fact WHERE batter_id IS NOT NULL)
SELECT DISTINCT fielder_2_1 AS catcher_id FROM fact
WHERE fielder_2_1 IS NOT NULL AND fielder_2_1 NOT IN (SELECT batter_id FROM batter)
