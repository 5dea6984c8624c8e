-- uses: filter_funnel
SELECT *, replace(format('{:,}', n_records), ',', '.') AS n_text, format('{:,}', n_records) AS n_text_en
FROM filter_funnel
