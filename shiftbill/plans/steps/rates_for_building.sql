SELECT * FROM east_rates WHERE building = 'NJ1'
