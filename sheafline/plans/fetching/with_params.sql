-- uses: resolved_specs
SELECT * FROM resolved_specs
