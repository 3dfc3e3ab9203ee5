SELECT * FROM sel
