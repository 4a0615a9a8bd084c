SELECT * FROM differences
