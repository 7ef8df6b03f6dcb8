-- uses: record_attributes
WITH filled AS (
    SELECT *, regexp_replace(name, '^characteristics_ch1\.[0-9]+\.', '') AS characteristic
    FROM record_attributes
    WHERE value <> '' AND regexp_matches(name, '^characteristics_ch1\.[0-9]+\.')
), positions AS (
    SELECT dataset_accession, characteristic, list(name ORDER BY n DESC, name) AS field_names
    FROM (SELECT dataset_accession, characteristic, name, count(*) AS n FROM filled GROUP BY ALL)
    GROUP BY ALL HAVING count(*) > 1
), per_record AS (
    SELECT dataset_accession, characteristic, record_id, count(DISTINCT value) AS n_values
    FROM filled GROUP BY ALL
)
SELECT dataset_accession, characteristic, field_names, count(*) AS filled_records,
       count(*) FILTER (n_values > 1) AS conflicting_records
FROM positions JOIN per_record USING (dataset_accession, characteristic)
GROUP BY ALL
