-- uses: study_admission
SELECT dataset_accession FROM study_admission WHERE outcome = 'accepted'
