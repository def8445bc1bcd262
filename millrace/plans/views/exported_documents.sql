-- The exported index, each document as a map.
SELECT doc_id, coalesce(try(json_transform(doc_json, '"MAP(VARCHAR, VARCHAR)"')), MAP {}) AS doc
FROM index_docs
