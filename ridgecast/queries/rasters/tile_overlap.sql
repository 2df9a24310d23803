-- uses: dem_lattice
SELECT region_id, tile_id, provider, len(posts) IS NOT DISTINCT FROM tiles.ny * tiles.nx AS is_sound
FROM dem_lattice JOIN dem_tiles AS tiles
  ON min_lat <= north AND max_lat >= south AND min_lon <= east AND max_lon >= west
