-- with: stripped, cleaned
SELECT * FROM cleaned
