-- uses: data_files
SELECT model, init_time, h3_res, count(*) AS files, count(*) - count(row_group_bytes) AS unreadable_files,
       sum(size_bytes)::BIGINT AS file_bytes,
       if(unreadable_files = 0, sum(len(row_group_bytes)), NULL)::BIGINT AS row_groups,
       if(unreadable_files = 0, sum(coalesce(list_sum(row_group_bytes), 0)), NULL)::BIGINT AS compressed_bytes
FROM (FROM data_files QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified DESC) = 1)
GROUP BY model, init_time, h3_res
