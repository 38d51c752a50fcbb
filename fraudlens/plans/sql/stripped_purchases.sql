-- with: stripped
SELECT * FROM stripped
