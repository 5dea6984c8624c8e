WITH decoded AS (
    SELECT file_id, sent_at, content,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text
    FROM deliveries
)
SELECT *,
       regexp_extract_all(coalesce(text, ''), '(?:"[^"]*"|[^"\r\n])+') AS records,
       [mark FOR mark IN ['|', ';', ','] IF contains(regexp_replace(records[1], '"[^"]*"', '', 'g'), mark)][1] AS sep
FROM decoded
