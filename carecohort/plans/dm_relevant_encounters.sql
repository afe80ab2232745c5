WITH f AS (
  SELECT e.id, e.patient_id, e.encounter_date,
    EXISTS (SELECT 1 FROM blood_pressures b WHERE b.encounter_id = e.id) AS has_bp,
    EXISTS (SELECT 1 FROM blood_sugars s WHERE s.encounter_id = e.id) AS has_sugar
  FROM encounters e
)
SELECT id, patient_id, encounter_date, has_bp, has_sugar FROM f WHERE has_sugar OR NOT has_bp
