SELECT region_id, max_lat - min_lat >= 170 AND max_lon - min_lon >= 350 AS is_global,
       least(greatest(min_lat - if(is_global, 0, 0.05e0), -90), 90) AS south,
       least(greatest(max_lat + if(is_global, 0, 0.05e0), -90), 90) AS north,
       least(greatest(min_lon - if(is_global, 0, 0.05e0), -180), 180) AS west,
       least(greatest(max_lon + if(is_global, 0, 0.05e0), -180), 180) AS east,
       greatest((max_lat - min_lat) / 2000, (max_lon - min_lon) / 2000, 0.0003e0) AS step_deg,
       ceil((north - south) / step_deg - 1e-6)::INT AS ny, ceil((east - west) / step_deg - 1e-6)::INT AS nx,
       ny::BIGINT * nx AS pixels
FROM job_regions WHERE min_lat <= max_lat AND min_lon <= max_lon
