-- Full copy of the material documents.
SELECT * FROM matdoc
