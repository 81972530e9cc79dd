-- All change rows of material 000000000000100001.
SELECT * FROM change_doc_items WHERE object_value = '000000000000100001'
