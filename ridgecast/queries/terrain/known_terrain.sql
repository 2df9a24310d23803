-- The cell terrain with NaN as null.
SELECT h3_index, h3_res,
       if(isfinite(COLUMNS(* EXCLUDE (h3_index, h3_res))), COLUMNS(* EXCLUDE (h3_index, h3_res)), NULL)::DOUBLE
FROM cell_terrain WHERE h3_res > 0
