SELECT * FROM win
