-- uses: envelopes
-- Every change record with its row key or its reason, and the cells that it would write.
SELECT *,
       CASE WHEN envelope_fault IS NULL THEN nullif(image['seq_no'], '') END AS row_key,
       coalesce(envelope_fault, if(coalesce(image['seq_no'], '') = '', 'missing_key', NULL)) AS reject_reason,
       CASE WHEN op_type = 'D' THEN map_concat(marked, MAP {'DELETE_FLAG': 'true'}) ELSE marked END AS written
FROM envelopes
