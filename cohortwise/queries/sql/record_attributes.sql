-- The first attribute of each name in each record, stripped.
SELECT record_id, dataset_accession, attribute.name AS name, trim(attribute.value, $white_space) AS value
FROM (SELECT record_id, dataset_accession, unnest(attributes) AS attribute,
             generate_subscripts(attributes, 1) AS place
      FROM phenotypes)
WHERE attribute.name IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY record_id, attribute.name)
