SELECT patient_id, CASE WHEN ('0x' || substr(md5(CAST(patient_id AS VARCHAR)), 1, 8))::UBIGINT % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT patient_id FROM patients) p
