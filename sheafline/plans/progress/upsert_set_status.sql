-- uses: done_flags
SELECT * FROM done_flags
