-- uses: pair_legs
SELECT * FROM pair_legs
