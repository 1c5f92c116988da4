-- uses: compared_columns
SELECT * EXCLUDE (pairing) FROM compared_columns WHERE pairing = 'chosen'
