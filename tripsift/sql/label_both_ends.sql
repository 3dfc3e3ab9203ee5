SELECT * FROM bl
