SELECT * FROM loc
