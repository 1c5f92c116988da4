-- The compared rows in which both sides are first rows and the target is no stand-in.
-- uses: compared_rows
SELECT * FROM compared_rows WHERE pairing = 'mapped' AND matched AND s.row_no = 1
