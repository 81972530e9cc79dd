-- Real value changes per object (both values present and different), most changed first.
SELECT object_value, count(*) AS changes
FROM change_doc_items
WHERE old_value <> new_value
GROUP BY object_value
ORDER BY changes DESC, object_value
