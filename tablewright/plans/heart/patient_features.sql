WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id) AS rn FROM patients) x WHERE rn = 1),
s AS (SELECT *, CASE WHEN ('0x' || substr(md5(CAST(patient_id AS VARCHAR)), 1, 8))::UBIGINT % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM p),
m AS (
  SELECT avg(CASE WHEN resting_bp <> 0 THEN resting_bp END) AS bp,
         avg(CASE WHEN cholesterol <> 0 THEN cholesterol END) AS chol,
         avg(max_heart_rate) AS hr
  FROM s WHERE split = 'train')
SELECT patient_id, split,
  [CAST(age AS DOUBLE),
   CASE WHEN lower(trim(sex)) IN ('m', 'male') THEN 1.0 ELSE 0.0 END,
   CASE WHEN chest_pain_type = 'typical' THEN 1.0 ELSE 0.0 END,
   CASE WHEN chest_pain_type = 'atypical' THEN 1.0 ELSE 0.0 END,
   CASE WHEN chest_pain_type = 'non-anginal' THEN 1.0 ELSE 0.0 END,
   CASE WHEN chest_pain_type = 'asymptomatic' THEN 1.0 ELSE 0.0 END,
   coalesce(CAST(CASE WHEN resting_bp <> 0 THEN resting_bp END AS DOUBLE), m.bp),
   coalesce(CAST(CASE WHEN cholesterol <> 0 THEN cholesterol END AS DOUBLE), m.chol),
   CAST(fasting_blood_sugar AS DOUBLE),
   CASE WHEN resting_ecg = 'normal' THEN 1.0 ELSE 0.0 END,
   CASE WHEN resting_ecg = 'st-t abnormality' THEN 1.0 ELSE 0.0 END,
   CASE WHEN resting_ecg = 'lv hypertrophy' THEN 1.0 ELSE 0.0 END,
   coalesce(CAST(max_heart_rate AS DOUBLE), m.hr),
   CASE WHEN exercise_angina = 'Y' THEN 1.0 ELSE 0.0 END,
   CAST(oldpeak AS DOUBLE),
   CASE WHEN st_slope = 'up' THEN 1.0 ELSE 0.0 END,
   CASE WHEN st_slope = 'flat' THEN 1.0 ELSE 0.0 END,
   CASE WHEN st_slope = 'down' THEN 1.0 ELSE 0.0 END]::DOUBLE[] AS features,
  CAST(heart_disease AS INTEGER) AS label
FROM s, m
