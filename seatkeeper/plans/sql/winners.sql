-- uses: candidates
SELECT * FROM candidates WHERE choice = 1
