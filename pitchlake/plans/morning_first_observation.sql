SELECT * FROM morning
