SELECT * FROM commons_values
