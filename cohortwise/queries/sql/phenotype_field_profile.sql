-- uses: record_attributes
WITH tallies AS (
    SELECT dataset_accession, name, nullif(value, '') AS value, count(nullif(value, '')) AS n
    FROM record_attributes GROUP BY ALL
), sizes AS (
    SELECT dataset_accession, count(*) AS study_records FROM phenotypes GROUP BY ALL
)
SELECT dataset_accession, name AS field_name, study_records, sum(n)::BIGINT AS filled_records,
       count(value) AS distinct_values, first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM tallies JOIN sizes USING (dataset_accession)
GROUP BY ALL
