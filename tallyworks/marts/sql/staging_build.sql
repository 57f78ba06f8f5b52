-- uses: staged_rows
SELECT * FROM staged_rows WHERE codigo_cargo IN (1, 3, 5)
