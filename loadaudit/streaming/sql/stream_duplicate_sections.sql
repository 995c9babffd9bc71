-- uses: repeated_sections
SELECT * FROM repeated_sections
