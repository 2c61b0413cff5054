-- Every staged hazard row with a real sampling date beside the raw one.
SELECT * EXCLUDE (sampling_date), sampling_date AS raw_sampling_date,
       CASE WHEN regexp_full_match(sampling_date, ' *\d{1,2}-\d{1,2}-\d{4} *') AND NOT contains(sampling_date, '0000')
            THEN CAST(try_strptime(trim(sampling_date, ' '), '%d-%m-%Y') AS DATE)
       END AS sampling_date
FROM staged_hazards
