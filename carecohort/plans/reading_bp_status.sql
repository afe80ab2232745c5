SELECT encounter_id,
  CASE WHEN systolic_bp >= 140 OR diastolic_bp >= 90 THEN 'uncontrolled'
       WHEN systolic_bp < 140 AND diastolic_bp < 90 THEN 'controlled' END AS status,
  coalesce(systolic_bp < 130 AND diastolic_bp < 80, false) AS below_130_80
FROM blood_pressures
