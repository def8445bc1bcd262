-- uses: merged_fields
FROM merged_fields
