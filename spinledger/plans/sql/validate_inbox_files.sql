-- uses: checked_files
WITH counted AS (
    SELECT *, CASE WHEN document IS NULL THEN NULL
                   WHEN kind <> 'library' THEN json_array_length(document)::BIGINT
                   ELSE len([t FOR t IN json_type(document, '$.tracks[*]')
                                        || json_type(document, '$.albums[*]')
                                        || json_type(document, '$.artists[*]') IF t <> 'NULL'])
              END AS n_records
    FROM checked_files
)
SELECT file_id, listener_id, delivery_id, kind AS source_kind,
       CASE WHEN kind = 'other' THEN 'ignored' WHEN n_records IS NULL THEN 'malformed'
            WHEN n_records = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       n_records
FROM counted
