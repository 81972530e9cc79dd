-- Distinct table keys per object with a real value change.
SELECT object_value, count(DISTINCT table_key) AS changed_keys
FROM change_doc_items
WHERE old_value <> new_value
GROUP BY object_value
