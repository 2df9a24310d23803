-- Each region with each resolution it asks for, and that resolution's first place in its list.
WITH lists AS (
    SELECT *, coalesce(nullif([res FOR res IN resolutions IF res IS NOT NULL], []), [5]) AS listed FROM job_regions
)
SELECT DISTINCT region_id, min_lat, max_lat, min_lon, max_lon, force_raster, h3_res,
       list_position(listed, h3_res) AS place
FROM (SELECT *, unnest(listed) AS h3_res FROM lists)
