-- uses: record_ages
SELECT * FROM record_ages WHERE age_2019 >= 4
