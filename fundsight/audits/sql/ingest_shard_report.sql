-- uses: dump_rows
SELECT
    shard_no,
    file_name,
    if(count(row_no) > 0, 'read', 'missing') AS status,
    count(row_no) AS rows_read,
    count(row_no) - count(id) AS null_id_rows,
    count(*) FILTER (copy_no = 1) AS rows_kept
FROM shard_list
LEFT JOIN (
    SELECT shard_no, row_no, id, row_number() OVER (PARTITION BY id ORDER BY shard_no, row_no) AS copy_no
    FROM dump_rows
) USING (shard_no)
GROUP BY shard_no, file_name
