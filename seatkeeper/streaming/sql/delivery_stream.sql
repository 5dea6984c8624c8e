-- uses: loaded_records
SELECT rbd, count(DISTINCT file_id) AS n_files, count(*) AS n_records, count(DISTINCT sal_run) AS n_students
FROM loaded_records WHERE file_id IN (SELECT min(file_id) FROM deliveries GROUP BY content)
GROUP BY rbd
