SELECT encounter_id,
  CASE
    WHEN lower(blood_sugar_type) IN ('rbs', 'random') THEN
      CASE WHEN blood_sugar_value < 140 THEN 'controlled'
           WHEN blood_sugar_value >= 140 AND blood_sugar_value <= 199 THEN 'moderate'
           WHEN blood_sugar_value >= 200 THEN 'high' END
    WHEN lower(blood_sugar_type) IN ('fbs', 'fasting') THEN
      CASE WHEN blood_sugar_value < 126 THEN 'controlled'
           WHEN blood_sugar_value >= 126 AND blood_sugar_value <= 199 THEN 'moderate'
           WHEN blood_sugar_value >= 200 THEN 'high' END
    WHEN lower(blood_sugar_type) = 'hba1c' THEN
      CASE WHEN blood_sugar_value < 7 THEN 'controlled'
           WHEN blood_sugar_value >= 7 AND blood_sugar_value <= 8.9 THEN 'moderate'
           WHEN blood_sugar_value >= 9 THEN 'high' END
  END AS status
FROM blood_sugars
