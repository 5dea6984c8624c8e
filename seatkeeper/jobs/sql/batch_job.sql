-- uses: audit_dimensions
SELECT * FROM audit_dimensions
