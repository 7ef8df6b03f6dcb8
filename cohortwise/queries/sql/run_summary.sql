-- uses: study_admission, resume_stopped_ingestion
SELECT * FROM study_admission LEFT JOIN resume_stopped_ingestion USING (dataset_accession)
