SELECT * FROM by_name
