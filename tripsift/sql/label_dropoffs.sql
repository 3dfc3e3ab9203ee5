SELECT * FROM dl
