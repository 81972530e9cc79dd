-- The material texts as copied into the recreated table.
SELECT * FROM material_texts
