-- Distinct change documents per object, no-op changes included.
SELECT object_value, count(DISTINCT change_number) AS change_documents
FROM change_doc_items
GROUP BY object_value
