SELECT h3_index, ancestor_res::INT AS ancestor_res, h3_res AS cell_res,
       (h3_index - ((h3_res - ancestor_res) << 52)) | ((1::BIGINT << (45 - 3 * ancestor_res)) - 1) AS ancestor_index,
       printf('%x', ancestor_index) AS ancestor_hex
FROM (SELECT *, unnest(range(h3_res)) AS ancestor_res FROM hex_cells)
