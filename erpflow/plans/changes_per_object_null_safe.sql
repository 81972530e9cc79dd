-- Value changes per object, counting changes to or from NULL.
SELECT object_value, count(*) AS changes
FROM change_doc_items
WHERE old_value IS DISTINCT FROM new_value
GROUP BY object_value
ORDER BY changes DESC, object_value
