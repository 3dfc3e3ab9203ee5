SELECT * FROM pl
